SELECT _id, "order", text, score, predicted_sentiment, sentiment_value
FROM prediction_log
ORDER BY "order" DESC, _id DESC
LIMIT 100

SELECT score, predicted_sentiment, count(*)::BIGINT AS rows
FROM prediction_log
GROUP BY score, predicted_sentiment

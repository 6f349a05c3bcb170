SELECT "order", text, score, predicted_sentiment, sentiment_value,
       count(*)::BIGINT AS copies, min(_id) AS first_id, max(_id) AS last_id
FROM prediction_log
GROUP BY "order", text, score, predicted_sentiment, sentiment_value
HAVING count(*) >= 2

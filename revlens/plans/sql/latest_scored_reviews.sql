SELECT "order",
       CASE WHEN predicted_sentiment = 'positif' THEN '😊 positif'
            WHEN predicted_sentiment = 'neutre' THEN '😐 neutre'
            ELSE '😠 ' || predicted_sentiment END AS sentiment,
       substr(text, 1, 80) || '...' AS preview
FROM prediction_log
ORDER BY "order" DESC, _id DESC
LIMIT 10

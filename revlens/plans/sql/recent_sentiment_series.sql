SELECT "order", sentiment_value
FROM (SELECT "order", sentiment_value FROM prediction_log
      ORDER BY "order" DESC, sentiment_value ASC LIMIT 100)
ORDER BY "order", sentiment_value

SELECT _id,
       json_object('order', "order", 'text', text, 'score', score,
                   'predicted_sentiment', predicted_sentiment,
                   'sentiment_value', sentiment_value)::VARCHAR AS value
FROM prediction_log

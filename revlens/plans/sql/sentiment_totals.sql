SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE predicted_sentiment = 'positif')::BIGINT AS positif,
       count(*) FILTER (WHERE predicted_sentiment = 'neutre')::BIGINT AS neutre,
       count(*) FILTER (WHERE predicted_sentiment = 'negatif')::BIGINT AS negatif
FROM prediction_log

WITH names(Sentiment, stored) AS (VALUES ('Positif', 'positif'), ('Neutre', 'neutre'), ('Négatif', 'negatif'))
SELECT n.Sentiment, (SELECT count(*) FROM holdout_predictions h WHERE h.predicted_label = n.stored)::BIGINT AS Count
FROM names n
WHERE (SELECT count(*) FROM holdout_predictions) > 0

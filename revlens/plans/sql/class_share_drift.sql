WITH classes(class) AS (VALUES ('negatif'), ('neutre'), ('positif')),
s AS (SELECT c.class,
             CASE WHEN (SELECT count(*) FROM prediction_log) > 0 THEN
               (SELECT count(*) FROM prediction_log p WHERE p.predicted_sentiment = c.class)::DOUBLE
               / (SELECT count(*) FROM prediction_log) END AS stream_share,
             CASE WHEN (SELECT count(*) FROM holdout_predictions) > 0 THEN
               (SELECT count(*) FROM holdout_predictions h WHERE h.predicted_label = c.class)::DOUBLE
               / (SELECT count(*) FROM holdout_predictions) END AS holdout_share
      FROM classes c)
SELECT class, stream_share, holdout_share, stream_share - holdout_share AS difference
FROM s

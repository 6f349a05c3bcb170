WITH classes AS (
  SELECT true_label AS class FROM holdout_predictions
  UNION SELECT predicted_label FROM holdout_predictions),
c AS (
  SELECT k.class,
         (SELECT count(*) FROM holdout_predictions h WHERE h.true_label = k.class)::BIGINT AS support,
         (SELECT count(*) FROM holdout_predictions h WHERE h.predicted_label = k.class)::BIGINT AS predicted,
         (SELECT count(*) FROM holdout_predictions h
           WHERE h.true_label = k.class AND h.predicted_label = k.class)::BIGINT AS hits
  FROM classes k),
m AS (
  SELECT class, support, predicted, hits,
         CASE WHEN predicted > 0 THEN hits::DOUBLE / predicted END AS precision,
         CASE WHEN support > 0 THEN hits::DOUBLE / support END AS recall
  FROM c)
SELECT class, support, predicted, hits, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM m

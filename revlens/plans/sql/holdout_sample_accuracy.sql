SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE correct)::BIGINT AS correct,
       (count(*) FILTER (WHERE correct))::DOUBLE * 100.0::DOUBLE / (count(*))::DOUBLE AS accuracy_pct
FROM holdout_predictions
HAVING count(*) > 0

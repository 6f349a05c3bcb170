SELECT CASE WHEN timestamp <> 0 THEN year(epoch_ms(timestamp * 1000))::INTEGER END AS year,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE correct)::BIGINT AS correct,
       (count(*) FILTER (WHERE correct))::DOUBLE / count(*) AS accuracy
FROM holdout_predictions
GROUP BY 1

WITH p AS (
  SELECT CASE WHEN Score IN ('4', '5') THEN 2.0 WHEN Score = '3' THEN 1.0 ELSE 0.0 END::DOUBLE AS label,
         Time::BIGINT AS seconds
  FROM reviews
  WHERE Score IN ('1', '2', '3', '4', '5') AND ProductId IS NOT NULL AND Time IS NOT NULL
    AND regexp_full_match(Time, '[0-9]{1,10}'))
SELECT date_trunc('month', epoch_ms(seconds * 1000))::DATE AS month, label, count(*)::BIGINT AS reviews
FROM p
GROUP BY 1, 2

WITH p AS (
  SELECT ProductId,
         CASE WHEN Score IN ('4', '5') THEN 2 WHEN Score = '3' THEN 1 ELSE 0 END AS label,
         CASE WHEN regexp_full_match(Time, '[0-9]{1,10}') THEN Time::BIGINT END AS seconds
  FROM reviews
  WHERE Score IN ('1', '2', '3', '4', '5') AND ProductId IS NOT NULL AND Time IS NOT NULL)
SELECT ProductId,
       count(*)::BIGINT AS reviews,
       count(*) FILTER (WHERE label = 0)::BIGINT AS negatif,
       count(*) FILTER (WHERE label = 1)::BIGINT AS neutre,
       count(*) FILTER (WHERE label = 2)::BIGINT AS positif,
       (count(*) FILTER (WHERE label = 2))::DOUBLE / count(*) AS positive_share,
       min(seconds) AS first_time, max(seconds) AS last_time
FROM p
GROUP BY ProductId

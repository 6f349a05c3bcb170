WITH s AS (
  SELECT CASE WHEN b < 80 THEN 'train' WHEN b < 90 THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT ('0x' || substr(md5('42:' || Id), 1, 8))::BIGINT % 100 AS b
        FROM reviews
        WHERE Score IN ('1', '2', '3', '4', '5') AND ProductId IS NOT NULL AND Time IS NOT NULL)),
names(split) AS (VALUES ('train'), ('validation'), ('test'))
SELECT n.split, count(s.split)::BIGINT AS rows
FROM names n LEFT JOIN s ON s.split = n.split
GROUP BY n.split

WITH t AS (
  SELECT Id,
         regexp_replace(lower(coalesce(Text, '')), '[^a-z\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g') AS text,
         CASE WHEN Score IN ('4', '5') THEN 2.0 WHEN Score = '3' THEN 1.0 ELSE 0.0 END::DOUBLE AS label,
         ProductId, Time
  FROM reviews
  WHERE Score IN ('1', '2', '3', '4', '5') AND ProductId IS NOT NULL AND Time IS NOT NULL
    AND ('0x' || substr(md5('42:' || Id), 1, 8))::BIGINT % 100 >= 90)
SELECT (row_number() OVER (ORDER BY md5('42:' || Id), Id) - 1)::BIGINT AS "order",
       text, label, ProductId, Time
FROM t

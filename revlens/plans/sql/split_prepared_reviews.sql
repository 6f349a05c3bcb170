WITH p AS (
  SELECT Id,
         regexp_replace(lower(coalesce(Text, '')), '[^a-z\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g') AS clean_text,
         CASE WHEN Score IN ('4', '5') THEN 2.0 WHEN Score = '3' THEN 1.0 ELSE 0.0 END::DOUBLE AS label,
         ProductId, Time,
         ('0x' || substr(md5('42:' || Id), 1, 8))::BIGINT % 100 AS bucket
  FROM reviews
  WHERE Score IN ('1', '2', '3', '4', '5') AND ProductId IS NOT NULL AND Time IS NOT NULL)
SELECT Id, clean_text, label, ProductId, Time,
       CASE WHEN bucket < 80 THEN 'train' WHEN bucket < 90 THEN 'validation' ELSE 'test' END AS split
FROM p

SELECT CASE WHEN b < 80 THEN 'train' WHEN b < 90 THEN 'validation' ELSE 'test' END AS split,
       label, count(*)::BIGINT AS rows
FROM (SELECT ('0x' || substr(md5('42:' || Id), 1, 8))::BIGINT % 100 AS b,
             CASE WHEN Score IN ('4', '5') THEN 2.0 WHEN Score = '3' THEN 1.0 ELSE 0.0 END::DOUBLE AS label
      FROM reviews
      WHERE Score IN ('1', '2', '3', '4', '5') AND ProductId IS NOT NULL AND Time IS NOT NULL)
GROUP BY 1, 2

WITH s AS (
  SELECT regexp_replace(lower(coalesce(Text, '')), '[^a-z\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g') AS clean_text,
         CASE WHEN b < 80 THEN 'train' WHEN b < 90 THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT Text, ('0x' || substr(md5('42:' || Id), 1, 8))::BIGINT % 100 AS b
        FROM reviews
        WHERE Score IN ('1', '2', '3', '4', '5') AND ProductId IS NOT NULL AND Time IS NOT NULL)),
t AS (
  SELECT clean_text,
         count(*) FILTER (WHERE split = 'train') AS train_rows,
         count(*) FILTER (WHERE split = 'validation') AS validation_rows,
         count(*) FILTER (WHERE split = 'test') AS test_rows,
         count(DISTINCT split) AS splits
  FROM s GROUP BY clean_text)
SELECT count(*) FILTER (WHERE splits >= 2)::BIGINT AS shared_texts,
       coalesce(sum(validation_rows), 0)::BIGINT AS validation_rows,
       coalesce(sum(validation_rows) FILTER (WHERE train_rows > 0), 0)::BIGINT AS validation_rows_in_train,
       coalesce(sum(test_rows), 0)::BIGINT AS test_rows,
       coalesce(sum(test_rows) FILTER (WHERE train_rows > 0), 0)::BIGINT AS test_rows_in_train
FROM t

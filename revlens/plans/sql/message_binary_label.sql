WITH d AS (
  SELECT "partition", "offset",
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN json_extract_string(decode(value), '$.score') END AS score
  FROM review_messages)
SELECT "partition", "offset", score,
       CASE WHEN score > '3' THEN 2.0 ELSE 0.0 END::DOUBLE AS flag
FROM d

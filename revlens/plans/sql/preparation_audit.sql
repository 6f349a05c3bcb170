WITH r AS (
  SELECT coalesce(Score IN ('1', '2', '3', '4', '5'), false) AS valid,
         coalesce(Score IN ('1', '2', '3', '4', '5'), false)
           AND ProductId IS NOT NULL AND Time IS NOT NULL AS kept,
         regexp_replace(lower(coalesce(Text, '')), '[^a-z\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g') = '' AS empty,
         CASE WHEN Score IN ('4', '5') THEN 2 WHEN Score = '3' THEN 1 ELSE 0 END AS label
  FROM reviews)
SELECT count(*)::BIGINT AS input_rows,
       count(*) FILTER (WHERE valid)::BIGINT AS valid_score_rows,
       count(*) FILTER (WHERE kept)::BIGINT AS prepared_rows,
       count(*) FILTER (WHERE kept AND empty)::BIGINT AS empty_text_rows,
       count(*) FILTER (WHERE kept AND label = 0)::BIGINT AS negatif_rows,
       count(*) FILTER (WHERE kept AND label = 1)::BIGINT AS neutre_rows,
       count(*) FILTER (WHERE kept AND label = 2)::BIGINT AS positif_rows
FROM r

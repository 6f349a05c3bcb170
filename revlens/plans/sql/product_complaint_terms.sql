WITH stop AS (
  -- Spark's default English stop-word list (181 words, in its own order).
  SELECT [
    'i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours',
    'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself',
    'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which',
    'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be',
    'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an',
    'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by',
    'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before',
    'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over',
    'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why',
    'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no',
    'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will',
    'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll',
    'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re',
    'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve',
    'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t',
    'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t',
    'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought',
    'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'
  ] AS stop_words),
p AS (
  SELECT DISTINCT Id, ProductId,
         regexp_replace(lower(coalesce(Text, '')), '[^a-z\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g') AS c
  FROM reviews WHERE Score IN ('1', '2') AND ProductId IS NOT NULL AND Time IS NOT NULL),
w AS (
  SELECT Id, ProductId,
         CASE WHEN regexp_full_match(c, '[\t-\r ]*') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(c, '[\t-\r ]+$', ''), '[\t-\r ]') END AS words
  FROM p),
t AS (
  SELECT ProductId, token, count(*) AS n
  FROM (SELECT ProductId, unnest(list_distinct(list_filter(words, lambda x: x <> '' AND NOT list_contains(stop_words, x)))) AS token
        FROM w CROSS JOIN stop)
  GROUP BY ALL),
c AS (SELECT ProductId, count(*) AS complaints FROM p GROUP BY ALL),
o AS (SELECT token, sum(n) AS of_all FROM t GROUP BY ALL),
d AS (
  SELECT ProductId, token, complaints, n, of_all, rows_of_all,
         n::HUGEINT * rows_of_all - of_all::HUGEINT * complaints AS more
  FROM t JOIN c USING (ProductId) JOIN o USING (token) CROSS JOIN (SELECT count(*) AS rows_of_all FROM p))
SELECT ProductId, rank::INTEGER AS rank, token, complaints::BIGINT AS complaints, n::BIGINT AS reviews,
       n / complaints AS share, of_all / rows_of_all AS overall_share
FROM (SELECT *, row_number() OVER (PARTITION BY ProductId ORDER BY more DESC, token) AS rank FROM d WHERE more > 0)
WHERE rank <= 10

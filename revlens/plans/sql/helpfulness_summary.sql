WITH votes AS (
    SELECT DISTINCT Id, ProductId,
           CASE WHEN voted THEN HelpfulnessNumerator::BIGINT END AS helpful,
           CASE WHEN voted THEN HelpfulnessDenominator::BIGINT END AS total
    FROM (SELECT *, coalesce(regexp_full_match(HelpfulnessNumerator, '[0-9]{1,9}')
                             AND regexp_full_match(HelpfulnessDenominator, '[0-9]{1,9}'), false) AS voted
          FROM reviews WHERE ProductId IS NOT NULL))
SELECT ProductId, count(*)::BIGINT AS reviews,
       count(*) FILTER (helpful > total)::BIGINT AS flagged,
       coalesce(sum(helpful) FILTER (helpful <= total), 0)::BIGINT AS helpful_votes,
       coalesce(sum(total) FILTER (helpful <= total), 0)::BIGINT AS total_votes,
       sum(helpful) FILTER (helpful <= total)
           / nullif(sum(total) FILTER (helpful <= total), 0)::DOUBLE AS helpful_share
FROM votes GROUP BY ProductId

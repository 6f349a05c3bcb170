WITH j AS (
  SELECT coalesce(score IN ('0', '1', '2'), false) AS judged, score, sentiment_value
  FROM prediction_log)
SELECT count(*) FILTER (WHERE judged)::BIGINT AS judged,
       count(*) FILTER (WHERE judged AND sentiment_value = TRY_CAST(score AS INTEGER))::BIGINT AS correct,
       CASE WHEN count(*) FILTER (WHERE judged) > 0
            THEN (count(*) FILTER (WHERE judged AND sentiment_value = TRY_CAST(score AS INTEGER)))::DOUBLE
                 / count(*) FILTER (WHERE judged) END AS accuracy,
       count(*) FILTER (WHERE NOT judged)::BIGINT AS unjudged
FROM j

WITH m AS (
  SELECT topic, "partition", "offset", min(quarantined_at) AS quarantined_at,
         arg_min(coalesce(predicted_sentiment, 'undecodable'), (quarantined_at, _id)) AS kind
  FROM quarantined_messages GROUP BY ALL),
d AS (SELECT topic, "partition", "offset", min(decided_at) AS decided_at FROM quarantine_decisions GROUP BY ALL),
s AS (
  SELECT kind, date_trunc('hour', quarantined_at) AS came,
         date_trunc('hour', greatest(quarantined_at, decided_at)) AS went, decided_at IS NOT NULL AS settled
  FROM m LEFT JOIN d USING (topic, "partition", "offset")),
e AS (
  SELECT came AS hour_start, (kind <> 'undecodable')::INT AS unknown, (kind = 'undecodable')::INT AS undecodable, 0 AS settled
  FROM s UNION ALL SELECT went, 0, 0, 1 FROM s WHERE settled),
h AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM e),
c AS (
  SELECT hour_start, coalesce(sum(unknown), 0)::BIGINT AS unknown, coalesce(sum(undecodable), 0)::BIGINT AS undecodable,
         coalesce(sum(settled), 0)::BIGINT AS settled
  FROM h LEFT JOIN e USING (hour_start) GROUP BY hour_start)
SELECT *, sum(unknown + undecodable - settled) OVER (ORDER BY hour_start)::BIGINT AS open FROM c

WITH firsts AS (
    SELECT produced_at, (epoch_us(stored_at) - epoch_us(produced_at)) / 1e6 AS seconds
    FROM scored_messages WHERE produced_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY stored_at, _id) = 1)
SELECT date_trunc('minute', produced_at) AS minute_start, count(*)::BIGINT AS messages,
       avg(seconds) AS avg_seconds, median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM firsts GROUP BY 1

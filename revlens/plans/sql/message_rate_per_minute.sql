SELECT make_timestamp((floor(epoch_us("timestamp") / 60000000) * 60000000)::BIGINT) AS minute_start,
       count(*)::BIGINT AS messages
FROM review_messages
GROUP BY 1

SELECT decode(value) AS payload, count(*)::BIGINT AS copies,
       min("timestamp")::TIMESTAMP AS first_timestamp, max("timestamp")::TIMESTAMP AS last_timestamp
FROM review_messages
GROUP BY value
HAVING count(*) >= 2

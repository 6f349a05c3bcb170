SELECT topic, "partition", count(*)::BIGINT AS messages,
       min("offset") AS min_offset, max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS gaps,
       min("timestamp")::TIMESTAMP AS first_timestamp, max("timestamp")::TIMESTAMP AS last_timestamp
FROM review_messages
GROUP BY topic, "partition"

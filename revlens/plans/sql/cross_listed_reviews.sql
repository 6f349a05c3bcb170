SELECT UserId, Time, Text,
       count(DISTINCT ProductId)::BIGINT AS products,
       count(DISTINCT Id)::BIGINT AS reviews,
       min(Id) AS first_id, max(Id) AS last_id
FROM reviews
WHERE UserId IS NOT NULL AND Time IS NOT NULL AND Text IS NOT NULL
GROUP BY UserId, Time, Text
HAVING count(DISTINCT ProductId) >= 2

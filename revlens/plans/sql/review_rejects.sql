SELECT Id,
       CASE WHEN Score IS NULL OR Score NOT IN ('1', '2', '3', '4', '5') THEN 'invalid_score'
            WHEN ProductId IS NULL THEN 'missing_product'
            ELSE 'missing_time' END AS reason,
       Score, ProductId, Time
FROM reviews
WHERE Score IS NULL OR Score NOT IN ('1', '2', '3', '4', '5') OR ProductId IS NULL OR Time IS NULL

SELECT (row_number() OVER (ORDER BY Count DESC, ProductId))::INTEGER AS rank, ProductId, Count
FROM (SELECT ProductId, count(*)::BIGINT AS Count FROM holdout_predictions GROUP BY ProductId)
QUALIFY rank <= 10

SELECT ProductId, count(*)::BIGINT AS Count
FROM holdout_predictions
GROUP BY ProductId

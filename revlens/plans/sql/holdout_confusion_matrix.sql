SELECT true_label, predicted_label, count(*)::BIGINT AS rows
FROM holdout_predictions
GROUP BY true_label, predicted_label

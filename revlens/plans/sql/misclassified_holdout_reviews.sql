SELECT _id, "order", text, true_label, predicted_label, correct, ProductId, timestamp
FROM holdout_predictions
WHERE NOT correct

SELECT (row_number() OVER (ORDER BY _id))::INTEGER AS run, _id, model, val_accuracy, test_accuracy, train_size,
       val_accuracy - lag(val_accuracy) OVER (ORDER BY _id) AS val_change,
       test_accuracy - lag(test_accuracy) OVER (ORDER BY _id) AS test_change
FROM model_runs

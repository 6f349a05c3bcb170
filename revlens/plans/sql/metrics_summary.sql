SELECT model,
       CASE WHEN val_accuracy IS NOT NULL THEN
         printf('%.2f', round(val_accuracy::DECIMAL(38, 18) * 100, 2)::DOUBLE) || '%' END AS val_accuracy_pct,
       CASE WHEN test_accuracy IS NOT NULL THEN
         printf('%.2f', round(test_accuracy::DECIMAL(38, 18) * 100, 2)::DOUBLE) || '%' END AS test_accuracy_pct
FROM model_runs
ORDER BY _id DESC
LIMIT 1

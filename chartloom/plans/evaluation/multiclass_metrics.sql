SELECT run_name, epoch_no, split_name, count(*) AS n, avg(CAST(predicted = y_true AS INTEGER)) AS accuracy,
       avg(loss) AS cross_entropy
FROM $multiclass_predictions
WHERE loss IS NOT NULL
GROUP BY ALL

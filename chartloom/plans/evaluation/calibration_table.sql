SELECT run_name, epoch_no, split_name, CAST(least(floor(10 * y_prob), 9) AS INTEGER) AS bin, count(*) AS n,
       count(*) FILTER (WHERE y_true = 1) AS n_positive, avg(y_prob) AS mean_score, avg(y_true) AS observed_rate
FROM $binary_predictions
GROUP BY ALL

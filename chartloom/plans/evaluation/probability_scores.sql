SELECT run_name, epoch_no, split_name, count(*) AS n, avg(y_true) AS prevalence, avg((y_prob - y_true) ** 2) AS brier,
       1 - brier / nullif(prevalence * (1 - prevalence), 0) AS brier_skill,
       avg(-ln(greatest(CASE y_true WHEN 1 THEN y_prob ELSE 1 - y_prob END, exp(-100)))) AS log_loss
FROM $binary_predictions
GROUP BY run_name, epoch_no, split_name

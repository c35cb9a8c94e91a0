SELECT run_name, epoch_no, split_name, count(*) AS n,
       count(*) FILTER (WHERE y_prob > 0.5 AND y_true = 1) AS tp,
       count(*) FILTER (WHERE y_prob > 0.5 AND y_true = 0) AS fp,
       count(*) FILTER (WHERE y_prob <= 0.5 AND y_true = 0) AS tn,
       count(*) FILTER (WHERE y_prob <= 0.5 AND y_true = 1) AS fn,
       (tp + tn) / n AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM $binary_predictions
GROUP BY run_name, epoch_no, split_name

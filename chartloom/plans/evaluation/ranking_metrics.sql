-- The ROC area by the rank-sum identity, with tied scores sharing their mean rank.
WITH ranked AS (
    SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mean_rank, avg(y_true) OVER downward AS share_above
    FROM $binary_predictions
    WINDOW upward AS (PARTITION BY run_name, epoch_no, split_name ORDER BY y_prob),
           downward AS (PARTITION BY run_name, epoch_no, split_name ORDER BY y_prob DESC)
)
SELECT run_name, epoch_no, split_name, count(*) AS n, count(*) FILTER (WHERE y_true = 1) AS n_positive,
       (avg(mean_rank) FILTER (WHERE y_true = 1) - (n_positive + 1) / 2) / nullif(n - n_positive, 0) AS roc_auc,
       avg(share_above) FILTER (WHERE y_true = 1) AS average_precision
FROM ranked
GROUP BY run_name, epoch_no, split_name

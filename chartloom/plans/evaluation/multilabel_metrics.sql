WITH cells AS (
    SELECT *, CAST(p > 0.5 AS INTEGER) AS flagged,
           avg(y) OVER (PARTITION BY prediction_id ORDER BY p DESC) AS share_above
    FROM $multilabel_cells
),
per_label AS (
    SELECT run_name, epoch_no, split_name, label_no, count(*) AS cells, sum(y) AS support,
           sum(flagged * y) AS tp, sum(flagged * (1 - y)) AS fp, sum((1 - flagged) * y) AS fn
    FROM cells GROUP BY ALL
),
over_labels AS (
    SELECT run_name, epoch_no, split_name, sum(fp + fn) / sum(cells) AS hamming_loss,
           coalesce(sum(tp) / nullif(sum(tp + fp), 0), 0) AS precision_micro,
           coalesce(sum(2 * tp) / nullif(sum(2 * tp + fp + fn), 0), 0) AS f1_micro,
           avg(coalesce(tp / nullif(support, 0), 0)) AS recall_macro,
           coalesce(sum(support * 2 * tp / nullif(2 * tp + fp + fn, 0)) / nullif(sum(support), 0), 0) AS f1_weighted,
           coalesce(sum(support * tp / nullif(tp + fp + fn, 0)) / nullif(sum(support), 0), 0) AS jaccard_weighted
    FROM per_label GROUP BY run_name, epoch_no, split_name
),
per_sample AS (
    SELECT run_name, epoch_no, split_name, prediction_id, bool_and(flagged = y) AS all_right,
           avg(share_above) FILTER (WHERE y = 1) AS average_precision
    FROM cells GROUP BY ALL
),
over_samples AS (
    SELECT run_name, epoch_no, split_name, count(*) AS n, avg(CAST(all_right AS INTEGER)) AS exact_match,
           avg(coalesce(average_precision, 0)) AS pr_auc_samples
    FROM per_sample GROUP BY ALL
)
SELECT run_name, epoch_no, split_name, n, hamming_loss, exact_match, precision_micro, f1_micro, recall_macro,
       f1_weighted, jaccard_weighted, pr_auc_samples
FROM over_samples JOIN over_labels USING (run_name, epoch_no, split_name)

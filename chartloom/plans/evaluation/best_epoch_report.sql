WITH areas AS (SELECT * FROM $ranking_metrics)
SELECT v.run_name, v.epoch_no AS best_epoch, v.average_precision AS val_ap, coalesce(t.n, 0) AS n_test,
       t.average_precision AS test_ap, t.roc_auc AS test_auc
FROM areas v
LEFT JOIN areas t ON t.run_name = v.run_name AND t.epoch_no = v.epoch_no AND t.split_name = 'test'
WHERE v.split_name = 'val' AND v.n_positive > 0
QUALIFY row_number() OVER (PARTITION BY v.run_name ORDER BY round(v.average_precision, 9) DESC, v.epoch_no) = 1

SELECT DISTINCT prediction_id, run_name, epoch_no, split_name, batch_no, y_true, y_prob
FROM inference_log
WHERE task = 'binary' AND y_true IN (0, 1) AND isfinite(y_prob) AND y_prob BETWEEN 0 AND 1

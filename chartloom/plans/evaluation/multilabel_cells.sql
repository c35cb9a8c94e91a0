-- One row per usable multilabel prediction and label, with its probability p and its 0/1 truth y.
WITH usable AS (
    SELECT DISTINCT prediction_id, run_name, epoch_no, split_name, person_id, true_labels, label_probs
    FROM inference_log
    WHERE task = 'multilabel' AND true_labels IS NOT NULL
      AND len([p FOR p IN label_probs IF p BETWEEN 0 AND 1]) = len(label_probs)
)
SELECT * EXCLUDE (true_labels, label_probs), CAST(list_contains(true_labels, label_no) AS INTEGER) AS y
FROM (SELECT *, unnest(label_probs) AS p, unnest(range(len(label_probs))) AS label_no FROM usable)

WITH usable AS (
    SELECT DISTINCT prediction_id, run_name, epoch_no, split_name, y_true, logits, list_max(logits) AS peak
    FROM inference_log
    WHERE task = 'multiclass' AND len(logits) > 0 AND len([z FOR z IN logits IF isfinite(z)]) = len(logits)
),
summed AS (SELECT *, list_sum([exp(z - peak) FOR z IN logits]) AS total FROM usable)
SELECT prediction_id, run_name, epoch_no, split_name, y_true, [exp(z - peak) / total FOR z IN logits] AS probabilities,
       list_position(logits, peak) - 1 AS predicted,
       CASE WHEN y_true >= 0 THEN ln(total) + (peak - logits[y_true + 1]) END AS loss
FROM summed

WITH tokens AS (SELECT *, max(token_idx) OVER (PARTITION BY time_h) + 1 AS vocabulary_size FROM $horizon_tokens),
hours AS (
    SELECT time_h, vocabulary_size, subject_id, mortality_tf, hour, list_sort(list(DISTINCT token_idx)) AS indexes
    FROM tokens GROUP BY time_h, vocabulary_size, subject_id, mortality_tf, hour
)
SELECT time_h, subject_id, list(indexes ORDER BY hour) AS itemidx, CAST(count(*) AS INTEGER) AS n_hours,
       vocabulary_size, mortality_tf
FROM hours
GROUP BY time_h, subject_id, vocabulary_size, mortality_tf

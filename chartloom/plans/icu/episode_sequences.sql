WITH hours AS (
    SELECT subject_id, mortality_tf, hour, list_sort(list(DISTINCT token_idx)) AS indexes
    FROM $measurement_tokens GROUP BY subject_id, mortality_tf, hour
)
SELECT subject_id, list(indexes ORDER BY hour) AS itemidx, mortality_tf FROM hours GROUP BY ALL

WITH hours AS (
    SELECT subject_id, hour, list_sort(list(DISTINCT token)) AS texts
    FROM $measurement_tokens GROUP BY subject_id, hour
),
decoded AS (SELECT subject_id, list(texts ORDER BY hour) AS tokens FROM hours GROUP BY ALL)
SELECT *, tokens[-1] AS last_tokens, CAST(len(list_distinct(flatten(tokens))) AS INTEGER) AS n_distinct FROM decoded

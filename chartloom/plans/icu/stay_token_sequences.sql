WITH kept AS (SELECT * FROM $stay_measurements WHERE hour <= 48),
sorted AS (
    SELECT source, itemid, list(valuenum ORDER BY valuenum) AS numbers FROM kept WHERE isfinite(valuenum) GROUP BY ALL
),
fitted AS (
    SELECT source, itemid, [numbers[((len(numbers) - 1) * k + 5) // 10 + 1] FOR k IN range(1, 11)] AS edges FROM sorted
),
spelled AS (
    SELECT icustay_id, subject_id, mortality_tf, hour,
           itemid || '_' || CASE
               WHEN isfinite(valuenum) THEN CAST(len([e FOR e IN edges IF e <= valuenum]) AS VARCHAR)
               WHEN source <> 'output' THEN regexp_replace(lower(value), ' ', '_')
           END AS token
    FROM kept LEFT JOIN fitted USING (source, itemid)
),
by_hour AS (
    SELECT icustay_id, subject_id, mortality_tf, hour, list_sort(list(DISTINCT token)) AS texts
    FROM spelled WHERE token IS NOT NULL GROUP BY icustay_id, subject_id, mortality_tf, hour
)
SELECT icustay_id, subject_id, list(hour ORDER BY hour) AS hours, list(texts ORDER BY hour) AS tokens, mortality_tf
FROM by_hour
GROUP BY ALL

-- Indexed tokens for windows of 24, 48 and 60 hours, each fitted on its own readings.
WITH windows AS (
    SELECT * FROM (SELECT *, unnest([24, 48, 60]) AS time_h FROM $timed_measurements)
    WHERE hour BETWEEN 0 AND time_h
),
sorted AS (
    SELECT time_h, source, itemid, list(valuenum ORDER BY valuenum) AS numbers
    FROM windows WHERE isfinite(valuenum) GROUP BY ALL
),
fitted AS (
    SELECT time_h, source, itemid, [numbers[((len(numbers) - 1) * k + 5) // 10 + 1] FOR k IN range(1, 11)] AS edges
    FROM sorted
),
tokens AS (
    SELECT time_h, source, row_id, subject_id, hour, mortality_tf,
           itemid || '_' || CASE
               WHEN isfinite(valuenum) THEN CAST(len([e FOR e IN edges IF e <= valuenum]) AS VARCHAR)
               WHEN source <> 'output' THEN regexp_replace(lower(value), ' ', '_')
           END AS token
    FROM windows LEFT JOIN fitted USING (time_h, source, itemid)
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY time_h ORDER BY token) - 1 AS INTEGER) AS token_idx
FROM tokens
WHERE token IS NOT NULL

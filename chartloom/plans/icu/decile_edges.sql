WITH readings AS (
    SELECT 'chart' AS source, itemid, valuenum FROM chartevents
    UNION ALL SELECT 'lab', itemid, valuenum FROM labevents
    UNION ALL SELECT 'output', itemid, value FROM outputevents
),
sorted AS (
    SELECT source, itemid, count(*) AS n, list(valuenum ORDER BY valuenum) AS numbers
    FROM readings WHERE isfinite(valuenum) GROUP BY ALL
)
SELECT source, itemid, n, [numbers[((n - 1) * k + 5) // 10 + 1] FOR k IN range(1, 11)] AS edges FROM sorted

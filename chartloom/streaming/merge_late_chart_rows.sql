WITH loads AS (
    SELECT 'final' AS stage, subject_id, itemid, charttime FROM chartevents
    UNION ALL
    SELECT 'first', subject_id, itemid, charttime FROM chartevents
    WHERE storetime IS NULL OR storetime <= charttime + INTERVAL 24 HOUR
),
timed AS (
    SELECT *, CAST(floor((epoch_us(charttime) - epoch_us(min(charttime) OVER (PARTITION BY stage, subject_id)))
                         / 3600e6) AS INTEGER) AS hour
    FROM loads
),
hours AS (
    SELECT stage, subject_id, hour, count(*) AS n_rows, list_sort(list(DISTINCT itemid)) AS itemids
    FROM timed WHERE hour <= 48 GROUP BY stage, subject_id, hour
)
SELECT f.subject_id, f.hour, f.n_rows, f.itemids,
       CASE WHEN b.n_rows IS NULL THEN 'inserted'
            WHEN b.n_rows = f.n_rows AND b.itemids = f.itemids THEN 'unchanged'
            ELSE 'updated' END AS change
FROM hours f
LEFT JOIN hours b ON b.stage = 'first' AND b.subject_id = f.subject_id AND b.hour = f.hour
WHERE f.stage = 'final'

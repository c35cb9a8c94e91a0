-- Every hour of every cohort stay, with the latest number of each of the 17 most charted items.
WITH taken AS (
    SELECT * FROM $stay_measurements WHERE source = 'chart' AND isfinite(valuenum) AND hour <= 48
),
items AS (
    SELECT itemid, list(valuenum ORDER BY valuenum)[count(*) // 2 + 1] AS median
    FROM taken GROUP BY itemid ORDER BY count(*) DESC, itemid LIMIT 17
),
hours AS (
    SELECT * FROM (SELECT *, CAST(unnest(range(49)) AS INTEGER) AS hour FROM $icu_cohort)
    WHERE intime + to_hours(hour) <= outtime
),
cells AS (
    SELECT h.icustay_id, h.hour, h.subject_id, h.mortality_tf, i.itemid,
           coalesce(last(t.valuenum ORDER BY t.charttime, t.row_id), any_value(i.median)) AS reading,
           CAST(count(*) FILTER (t.hour = h.hour) > 0 AS INTEGER) AS seen
    FROM hours h
    CROSS JOIN items i
    LEFT JOIN taken t ON t.hadm_id = h.hadm_id AND t.itemid = i.itemid AND t.hour <= h.hour
    GROUP BY h.icustay_id, h.hour, h.subject_id, h.mortality_tf, i.itemid
)
SELECT icustay_id, hour, subject_id, list(itemid ORDER BY itemid) AS itemids,
       list(reading ORDER BY itemid) AS readings, list(seen ORDER BY itemid) AS observed, mortality_tf
FROM cells GROUP BY ALL

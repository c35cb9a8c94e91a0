-- The cohort's readings with their hour, before any cut. Charts count from the patient's first chart.
WITH charts AS (
    SELECT *, epoch_us(charttime) - epoch_us(min(charttime) OVER (PARTITION BY subject_id)) AS elapsed
    FROM chartevents
),
timed AS (
    SELECT 'chart' AS source, row_id, subject_id, itemid, charttime,
           CAST(floor(elapsed / 3600e6) AS INTEGER) AS hour, value, valuenum
    FROM charts
    UNION ALL
    SELECT source, row_id, subject_id, itemid, charttime, hour, value, valuenum
    FROM $stay_measurements
    WHERE source <> 'chart'
)
SELECT timed.*, outcomes.mortality_tf
FROM timed
JOIN (SELECT subject_id, bool_or(mortality_tf) AS mortality_tf FROM $icu_cohort GROUP BY ALL) outcomes
    USING (subject_id)

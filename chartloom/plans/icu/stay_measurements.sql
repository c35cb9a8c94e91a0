-- Readings of all three sources taken during a cohort stay, with the hour of that stay.
WITH cohort AS (SELECT * FROM $icu_cohort),
readings AS (
    SELECT 'chart' AS source, row_id, subject_id, hadm_id, itemid, charttime, value, valuenum FROM chartevents
    UNION ALL
    SELECT 'lab', row_id, subject_id, hadm_id, itemid, charttime, value, valuenum FROM labevents
    UNION ALL
    SELECT 'output', row_id, subject_id, hadm_id, itemid, charttime, '', value FROM outputevents
    WHERE icustay_id IN (SELECT icustay_id FROM cohort)
)
SELECT r.*, c.icustay_id, c.mortality_tf,
       CAST(floor((epoch_us(r.charttime) - epoch_us(c.intime)) / 3600e6) AS INTEGER) AS hour
FROM readings r
JOIN cohort c ON c.subject_id = r.subject_id AND c.hadm_id = r.hadm_id
WHERE r.charttime BETWEEN c.intime AND c.outtime

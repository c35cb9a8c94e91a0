WITH joined AS (
    SELECT s.*
    FROM icustays s
    JOIN admissions a ON a.subject_id = s.subject_id AND a.hadm_id = s.hadm_id
    JOIN patients p ON p.subject_id = s.subject_id
),
no_transfer AS (SELECT * FROM joined WHERE first_wardid = last_wardid AND first_careunit = last_careunit),
single_stay AS (SELECT * FROM no_transfer QUALIFY count(*) OVER (PARTITION BY hadm_id) = 1),
steps AS (
    SELECT 1 AS step_no, 'joined' AS step_name, count(*) AS n_stays, count(DISTINCT subject_id) AS n_patients
    FROM joined
    UNION ALL SELECT 2, 'no_transfer', count(*), count(DISTINCT subject_id) FROM no_transfer
    UNION ALL SELECT 3, 'single_stay', count(*), count(DISTINCT subject_id) FROM single_stay
    UNION ALL SELECT 4, 'adult', count(*), count(DISTINCT subject_id) FROM $icu_cohort
)
SELECT *, coalesce(lag(n_stays) OVER (ORDER BY step_no), (SELECT count(*) FROM icustays)) - n_stays AS n_dropped
FROM steps

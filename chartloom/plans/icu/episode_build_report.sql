-- The report of a build into an empty folder.
WITH cohort AS (SELECT * FROM $icu_cohort), tokens AS (SELECT * FROM $measurement_tokens)
SELECT 'cohort' AS stage, 1 AS stage_no, false AS reused, count(*) AS n_rows, count(DISTINCT subject_id) AS n_patients
FROM cohort
UNION ALL SELECT 'labels', 2, false, count(DISTINCT subject_id), count(DISTINCT subject_id) FROM cohort
UNION ALL SELECT 'window', 3, false, count(*), count(DISTINCT subject_id) FROM $windowed_measurements
UNION ALL SELECT 'tokens', 4, false, count(*), count(DISTINCT subject_id) FROM tokens
UNION ALL SELECT 'vocabulary', 5, false, count(DISTINCT token), NULL FROM tokens
UNION ALL SELECT 'sequences', 6, false, count(DISTINCT subject_id), count(DISTINCT subject_id) FROM tokens

-- The admissions of known patients, with their place in time and the outcome of the next one.
SELECT *, CAST(row_number() OVER history - 1 AS INTEGER) AS visit_pos,
       lead(CAST(coalesce(hospital_expire_flag = 1, false) AS INTEGER)) OVER history AS next_outcome
FROM admissions
WHERE subject_id IN (SELECT subject_id FROM patients)
WINDOW history AS (PARTITION BY subject_id ORDER BY admittime, dischtime, hadm_id)

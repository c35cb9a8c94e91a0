WITH ids AS (
    SELECT 'chartevents' AS table_name, subject_id, hadm_id FROM chartevents
    UNION ALL SELECT 'labevents', subject_id, hadm_id FROM labevents
    UNION ALL SELECT 'outputevents', subject_id, hadm_id FROM outputevents
    UNION ALL SELECT 'visit_codes', subject_id, hadm_id FROM visit_codes
)
SELECT table_name, subject_id, hadm_id,
       CASE WHEN subject_id IS NULL OR hadm_id IS NULL THEN 'missing_id'
            WHEN hadm_id NOT IN (SELECT hadm_id FROM admissions) THEN 'unknown_admission'
            ELSE 'other_patient' END AS reason,
       count(*) AS n_rows
FROM ids
WHERE NOT EXISTS (SELECT 1 FROM admissions a WHERE a.subject_id = ids.subject_id AND a.hadm_id = ids.hadm_id)
GROUP BY table_name, subject_id, hadm_id

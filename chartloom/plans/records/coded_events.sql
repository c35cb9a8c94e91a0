SELECT hadm_id, source_table,
       CAST(row_number() OVER (PARTITION BY hadm_id, source_table ORDER BY seq_num, startdate, code, dosage) - 1
            AS INTEGER) AS position,
       subject_id,
       CASE source_table WHEN 'DIAGNOSES_ICD' THEN 'ICD9CM' WHEN 'PROCEDURES_ICD' THEN 'ICD9PROC' ELSE 'NDC' END
           AS vocabulary,
       code, startdate AS event_time, dosage
FROM visit_codes v
WHERE code <> ''
  AND (source_table IN ('DIAGNOSES_ICD', 'PRESCRIPTIONS') OR source_table = 'PROCEDURES_ICD' AND seq_num IS NOT NULL)
  AND EXISTS (SELECT 1 FROM $ordered_visits a WHERE a.subject_id = v.subject_id AND a.hadm_id = v.hadm_id)

SELECT hadm_id, subject_id, procedures, drugs AS prescriptions, next_outcome AS label
FROM $visit_code_lists
WHERE next_outcome IS NOT NULL AND len(procedures) > 0 AND len(drugs) > 0

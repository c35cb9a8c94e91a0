SELECT hadm_id, subject_id, conditions, procedures, drugs, next_outcome AS label
FROM $visit_code_lists
WHERE next_outcome IS NOT NULL AND len(conditions) > 0 AND len(procedures) > 0 AND len(drugs) > 0

SELECT hadm_id, subject_id, CAST(row_number() OVER history - 1 AS INTEGER) AS visit_no,
       list(v.conditions) OVER history AS conditions, list(v.procedures) OVER history AS procedures,
       array_pop_back(list(atc3) OVER history) AS drugs_all, atc3 AS drugs
FROM $visit_code_lists v JOIN $map_drugs_to_atc3 USING (hadm_id, subject_id)
WHERE len(v.conditions) > 0 AND len(v.procedures) > 0 AND len(atc3) > 0
WINDOW history AS (PARTITION BY subject_id ORDER BY visit_pos)

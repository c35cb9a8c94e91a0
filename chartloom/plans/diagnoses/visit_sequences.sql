SELECT subject_id, list(hadm_id ORDER BY visit_no) AS hadm_ids, list(codes ORDER BY visit_no) AS visits,
       CAST(count(*) AS INTEGER) AS n_visits, arg_min(mortality, visit_no) AS mortality
FROM $diagnosis_visits
GROUP BY subject_id
HAVING count(*) >= 2

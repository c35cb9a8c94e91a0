SELECT subject_id, CAST(row_number() OVER (ORDER BY subject_id) - 1 AS INTEGER) AS position,
       (SELECT count(*) FROM admissions t WHERE t.subject_id = p.subject_id) AS n_admissions,
       (SELECT count(*) FROM icustays t WHERE t.subject_id = p.subject_id) AS n_icustays,
       (SELECT count(*) FROM chartevents t WHERE t.subject_id = p.subject_id) AS n_chartevents,
       (SELECT count(*) FROM labevents t WHERE t.subject_id = p.subject_id) AS n_labevents,
       (SELECT count(*) FROM outputevents t WHERE t.subject_id = p.subject_id) AS n_outputevents,
       (SELECT count(*) FROM visit_codes t WHERE t.subject_id = p.subject_id) AS n_visit_codes
FROM (SELECT subject_id FROM patients ORDER BY subject_id LIMIT 1000) p

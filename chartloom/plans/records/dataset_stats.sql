SELECT t.source_table, count(e.code) AS n_events, count(DISTINCT subject_id) AS n_patients,
       count(DISTINCT hadm_id) AS n_visits, count(DISTINCT vocabulary || ':' || code) AS n_codes,
       count(e.code) / nullif((SELECT count(*) FROM $ordered_visits), 0) AS events_per_visit
FROM (SELECT unnest(['DIAGNOSES_ICD', 'PROCEDURES_ICD', 'PRESCRIPTIONS', 'ALL']) AS source_table) t
LEFT JOIN (SELECT *, unnest([source_table, 'ALL']) AS counted_in FROM $coded_events) e ON e.counted_in = t.source_table
GROUP BY t.source_table

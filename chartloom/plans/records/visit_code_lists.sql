-- Each visit's distinct codes per source table, by first position. A list is null without events.
WITH firsts AS (SELECT hadm_id, source_table, code, min(position) AS place FROM $coded_events GROUP BY ALL)
SELECT hadm_id, subject_id, visit_pos, next_outcome,
       list(code ORDER BY place) FILTER (WHERE source_table = 'DIAGNOSES_ICD') AS conditions,
       list(code ORDER BY place) FILTER (WHERE source_table = 'PROCEDURES_ICD') AS procedures,
       list(code ORDER BY place) FILTER (WHERE source_table = 'PRESCRIPTIONS') AS drugs
FROM firsts JOIN $ordered_visits USING (hadm_id)
GROUP BY ALL

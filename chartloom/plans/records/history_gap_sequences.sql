WITH firsts AS (
    SELECT hadm_id, min(position) AS place, CAST(dense_rank() OVER (ORDER BY code) + 2 AS INTEGER) AS token_idx
    FROM $coded_events WHERE source_table = 'DIAGNOSES_ICD' GROUP BY hadm_id, code
),
lists AS (SELECT hadm_id, list(token_idx ORDER BY place) AS indexes FROM firsts GROUP BY ALL)
SELECT hadm_id, subject_id, CAST(row_number() OVER history AS INTEGER) AS n_visits,
       array_pop_back(flatten(list(indexes || [2]) OVER history)) AS token_ids
FROM lists JOIN $ordered_visits USING (hadm_id)
WINDOW history AS (PARTITION BY subject_id ORDER BY visit_pos)

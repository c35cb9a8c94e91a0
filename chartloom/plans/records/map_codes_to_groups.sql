WITH events AS (
    SELECT e.*, coalesce([t.code FOR t IN m.maps_to IF t.code IS NOT NULL
                          AND t.vocabulary = CASE e.vocabulary WHEN 'ICD9CM' THEN 'CCSCM' ELSE 'CCSPROC' END], [])
               AS targets
    FROM $coded_events e
    JOIN $code_lookup l ON l.vocabulary = e.vocabulary AND l.code = e.code
    LEFT JOIN medical_codes m ON m.vocabulary = e.vocabulary AND m.code = l.standard_code
    WHERE source_table <> 'PRESCRIPTIONS'
),
firsts AS (
    SELECT hadm_id, source_table, target, min(position) AS place
    FROM (SELECT *, unnest(targets) AS target FROM events) GROUP BY ALL
),
lists AS (SELECT hadm_id, source_table, list(target ORDER BY place, target) AS codes FROM firsts GROUP BY ALL)
SELECT hadm_id, source_table, subject_id, coalesce(codes, []) AS group_codes, count(*) AS n_events,
       count(*) FILTER (WHERE len(targets) = 0) AS n_unmapped
FROM events LEFT JOIN lists USING (hadm_id, source_table)
GROUP BY ALL

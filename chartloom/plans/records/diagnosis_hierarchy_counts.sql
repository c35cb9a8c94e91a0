WITH lineage AS MATERIALIZED (SELECT * FROM $code_lineage WHERE vocabulary = 'ICD9CM'),
diagnoses AS MATERIALIZED (
    SELECT subject_id, hadm_id, standard_code
    FROM $coded_events JOIN $code_lookup USING (vocabulary, code)
    WHERE vocabulary = 'ICD9CM'
)
SELECT up.ancestor AS code, coalesce(own.level, 1) AS level, count(*) AS n_events,
       count(*) FILTER (WHERE up.depth = 0) AS n_direct,
       count(DISTINCT hadm_id) AS n_visits, count(DISTINCT subject_id) AS n_patients
FROM diagnoses
JOIN lineage up ON up.code = standard_code
LEFT JOIN (SELECT code, level FROM lineage WHERE depth = 0) own ON own.code = up.ancestor
GROUP BY ALL

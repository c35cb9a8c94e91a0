WITH links AS (
    SELECT vocabulary, code, target.vocabulary AS to_vocabulary, target.code AS to_code
    FROM (SELECT vocabulary, code, unnest(maps_to) AS target FROM medical_codes)
    WHERE target.code IS NOT NULL
),
translations AS (
    SELECT vocabulary, code, to_code AS result FROM links
    WHERE vocabulary = 'ICD9CM' AND to_vocabulary = 'CCSCM' OR vocabulary = 'ICD9PROC' AND to_vocabulary = 'CCSPROC'
    UNION
    SELECT product.vocabulary, product.code, l.ancestor
    FROM links product
    JOIN links concept ON concept.vocabulary = product.to_vocabulary AND concept.code = product.to_code
    JOIN $code_lineage l ON l.vocabulary = concept.to_vocabulary AND l.code = concept.to_code
    WHERE product.vocabulary = 'NDC' AND concept.vocabulary = 'RxNorm' AND l.vocabulary = 'ATC' AND l.level - l.depth = 3
      AND l.ancestor IN (SELECT code FROM $code_lineage WHERE vocabulary = 'ATC' AND level = 3)
),
firsts AS (
    SELECT e.subject_id, e.hadm_id, e.source_table, t.result, min(e.position) AS place
    FROM $coded_events e
    JOIN $code_lookup s ON s.vocabulary = e.vocabulary AND s.code = e.code
    JOIN translations t ON t.vocabulary = e.vocabulary AND t.code = s.standard_code
    GROUP BY ALL
)
SELECT hadm_id, subject_id,
       list(result ORDER BY place, result) FILTER (WHERE source_table = 'DIAGNOSES_ICD') AS conditions,
       list(result ORDER BY place, result) FILTER (WHERE source_table = 'PROCEDURES_ICD') AS procedures,
       list(result ORDER BY place, result) FILTER (WHERE source_table = 'PRESCRIPTIONS') AS drugs,
       next_outcome AS label
FROM firsts JOIN $ordered_visits USING (subject_id, hadm_id)
WHERE next_outcome IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT source_table) = 3

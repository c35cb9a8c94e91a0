WITH pairs AS (
    SELECT DISTINCT target.code AS rxnorm_code, code AS product
    FROM (SELECT code, unnest(maps_to) AS target FROM medical_codes WHERE vocabulary = 'NDC')
    WHERE target.vocabulary = 'RxNorm' AND target.code IS NOT NULL
)
SELECT rxnorm_code, m.name, list_sort(list(DISTINCT product)) AS ndc_codes, count(v.code) AS n_prescriptions,
       count(DISTINCT v.subject_id) AS n_patients
FROM pairs
LEFT JOIN medical_codes m ON m.vocabulary = 'RxNorm' AND m.code = rxnorm_code
LEFT JOIN visit_codes v ON v.source_table = 'PRESCRIPTIONS' AND v.code = product
GROUP BY rxnorm_code, m.name

WITH used AS (
    SELECT CASE source_table WHEN 'DIAGNOSES_ICD' THEN 'ICD9CM' WHEN 'PROCEDURES_ICD' THEN 'ICD9PROC' ELSE 'NDC' END
               AS vocabulary,
           code, count(*) AS n_rows
    FROM visit_codes
    WHERE code <> '' AND source_table IN ('DIAGNOSES_ICD', 'PROCEDURES_ICD', 'PRESCRIPTIONS')
    GROUP BY ALL
),
dotted AS (
    SELECT *, CASE WHEN vocabulary = 'NDC' OR contains(code, '.') THEN code
                   WHEN vocabulary = 'ICD9PROC' THEN regexp_replace(code, '^(..)(.)', '\1.\2', 's')
                   WHEN starts_with(code, 'E') THEN regexp_replace(code, '^(....)(.)', '\1.\2', 's')
                   ELSE regexp_replace(code, '^(...)(.)', '\1.\2', 's') END AS standard_code
    FROM used
)
SELECT d.vocabulary, d.code, standard_code, m.code IS NOT NULL AS known, name, description, indication, n_rows
FROM dotted d
LEFT JOIN medical_codes m ON m.vocabulary = d.vocabulary AND m.code = d.standard_code

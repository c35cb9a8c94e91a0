WITH counted AS (
    SELECT subject_id, left(code, CASE WHEN starts_with(code, 'E') THEN 4 ELSE 3 END) AS category, count(*) AS n
    FROM visit_codes
    WHERE source_table = 'DIAGNOSES_ICD' AND subject_id IS NOT NULL AND code <> ''
    GROUP BY ALL
)
SELECT subject_id, CAST(bool_or(category = '428') AS INTEGER) AS label,
       coalesce(list(category ORDER BY category) FILTER (WHERE category <> '428'), []) AS categories,
       coalesce(list(n ORDER BY category) FILTER (WHERE category <> '428'), []) AS n_rows
FROM counted
GROUP BY subject_id

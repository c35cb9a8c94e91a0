WITH classes AS (
    SELECT DISTINCT product.code, l.ancestor AS class
    FROM (SELECT code, unnest(maps_to) AS target FROM medical_codes WHERE vocabulary = 'NDC') product
    JOIN $code_lineage l ON l.vocabulary = product.target.vocabulary AND l.code = product.target.code
    WHERE l.vocabulary = 'ATC' AND l.level - l.depth = 3
      AND l.ancestor IN (SELECT code FROM $code_lineage WHERE vocabulary = 'ATC' AND level = 3)
),
events AS (SELECT * FROM $coded_events WHERE source_table = 'PRESCRIPTIONS'),
firsts AS (SELECT hadm_id, class, min(position) AS place FROM events JOIN classes USING (code) GROUP BY ALL),
lists AS (SELECT hadm_id, list(class ORDER BY place, class) AS codes FROM firsts GROUP BY ALL)
SELECT hadm_id, subject_id, coalesce(codes, []) AS atc3, count(*) AS n_events,
       count(*) FILTER (WHERE code NOT IN (SELECT code FROM classes)) AS n_unmapped
FROM events LEFT JOIN lists USING (hadm_id)
GROUP BY ALL

WITH RECURSIVE chain AS (
    SELECT vocabulary, code, code AS ancestor, 0 AS depth, [code] AS seen FROM medical_codes
    UNION ALL
    SELECT c.vocabulary, c.code, m.parent_code, c.depth + 1, list_append(c.seen, m.parent_code)
    FROM chain c
    JOIN medical_codes m ON m.vocabulary = c.vocabulary AND m.code = c.ancestor
    WHERE NOT list_contains(c.seen, m.parent_code)
)
SELECT c.vocabulary, c.code, c.ancestor, c.depth, m.name AS ancestor_name
FROM chain c
LEFT JOIN medical_codes m ON m.vocabulary = c.vocabulary AND m.code = c.ancestor
WHERE c.depth > 0

-- Every listed code with itself and each of its ancestors, and the code's own level.
SELECT *, CAST(count(*) OVER (PARTITION BY vocabulary, code) AS INTEGER) AS level
FROM (
    SELECT vocabulary, code, ancestor, depth FROM $code_ancestors
    UNION ALL SELECT vocabulary, code, code, 0 FROM medical_codes
)

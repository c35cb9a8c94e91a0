WITH cells AS (
    SELECT graph_id, src, degree, kind, sum(CASE WHEN atom = kind THEN weight ELSE 0 END) AS value
    FROM (SELECT *, unnest(range(7)) AS kind FROM $molecule_adjacency) GROUP BY ALL
)
SELECT graph_id, CAST(src AS INTEGER) AS node_no, CAST(degree AS INTEGER) AS degree,
       list(value ORDER BY kind) AS features
FROM cells
GROUP BY ALL

-- The distinct edges whose ends are both nodes.
SELECT DISTINCT graph_id, edge.src AS src, edge.dst AS dst
FROM (SELECT graph_id, len(atoms) AS n, unnest(edges) AS edge FROM molecules)
WHERE edge.src BETWEEN 0 AND n - 1 AND edge.dst BETWEEN 0 AND n - 1

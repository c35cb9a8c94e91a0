-- Three hops, stated as the sum over all walks of three steps.
WITH steps AS (SELECT * FROM $molecule_adjacency),
walks AS (
    SELECT a.graph_id, c.atom AS kind, sum(a.weight * b.weight * c.weight) AS total
    FROM steps a
    JOIN steps b ON b.graph_id = a.graph_id AND b.src = a.dst
    JOIN steps c ON c.graph_id = b.graph_id AND c.src = b.dst
    GROUP BY ALL
)
SELECT graph_id, label, list(coalesce(total, 0) / n ORDER BY kind) AS embedding
FROM (SELECT graph_id, label, len(atoms) AS n, unnest(range(7)) AS kind FROM molecules WHERE len(atoms) > 0)
LEFT JOIN walks USING (graph_id, kind)
GROUP BY graph_id, label

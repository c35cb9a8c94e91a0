-- Every edge and every node's own loop, with its degree-normalised weight and the atom type at its far end.
WITH nodes AS (SELECT graph_id, unnest(range(len(atoms))) AS node, unnest(atoms) AS atom FROM molecules),
links AS (SELECT * FROM $molecule_edges UNION ALL SELECT graph_id, node, node FROM nodes),
degrees AS (SELECT graph_id, src AS node, count(*) AS degree FROM links GROUP BY ALL)
SELECT l.graph_id, l.src, l.dst, near.degree, 1 / sqrt(near.degree * far.degree) AS weight, n.atom
FROM links l
JOIN degrees near ON near.graph_id = l.graph_id AND near.node = l.src
JOIN degrees far ON far.graph_id = l.graph_id AND far.node = l.dst
JOIN nodes n ON n.graph_id = l.graph_id AND n.node = l.dst

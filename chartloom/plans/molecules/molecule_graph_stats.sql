WITH links AS (SELECT * FROM $molecule_edges),
shapes AS (
    SELECT e.graph_id, count(*) AS n, bool_or(e.src = e.dst) AS loops, bool_and(back.src IS NOT NULL) AS symmetrical
    FROM links e LEFT JOIN links back ON back.graph_id = e.graph_id AND back.src = e.dst AND back.dst = e.src
    GROUP BY ALL
),
bonded AS (
    SELECT graph_id, count(DISTINCT node) AS n_bonded
    FROM (SELECT graph_id, unnest([src, dst]) AS node FROM links WHERE src <> dst) GROUP BY ALL
)
SELECT graph_id, CAST(coalesce(len(atoms), 0) AS INTEGER) AS n_nodes, CAST(coalesce(n, 0) AS INTEGER) AS n_edges,
       CAST(coalesce(len(edges), 0) AS INTEGER) - n_edges AS n_ignored, n_edges / nullif(n_nodes, 0) AS mean_degree,
       coalesce(n_bonded, 0) < n_nodes AS has_isolated, coalesce(loops, false) AS has_self_loop,
       coalesce(symmetrical, true) AS is_undirected
FROM molecules LEFT JOIN shapes USING (graph_id) LEFT JOIN bonded USING (graph_id)

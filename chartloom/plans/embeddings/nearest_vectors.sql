WITH usable AS (SELECT * FROM $finite_vectors WHERE norm > 0),
cells AS (SELECT vec_id, unnest(range(64)) AS axis, unnest(v) / norm AS x FROM usable),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbor_id, sum(q.x * c.x ORDER BY q.axis) AS cosine
    FROM cells q JOIN cells c ON c.axis = q.axis AND c.vec_id <> q.vec_id
    WHERE q.vec_id IN (SELECT min(vec_id) FROM usable WHERE label IS NOT NULL GROUP BY label)
    GROUP BY ALL
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(cosine, 12) DESC, neighbor_id) AS INTEGER) AS rank,
       neighbor_id, cosine
FROM scored
QUALIFY rank <= 10

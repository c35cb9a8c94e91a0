WITH cells AS (
    SELECT label, vec_id, unnest(range(64)) AS axis, unnest(v) / norm AS x
    FROM $finite_vectors WHERE norm > 0 AND label IS NOT NULL
),
centred AS (SELECT *, avg(x) OVER (PARTITION BY label, axis) AS centre FROM cells),
scored AS (
    SELECT label, vec_id, sum(x * centre) / sqrt(sum(centre * centre)) AS cosine
    FROM centred GROUP BY label, vec_id HAVING sum(centre * centre) > 1e-24
)
SELECT *, count(*) OVER (PARTITION BY label) AS n_members
FROM scored
QUALIFY n_members >= 3 AND row_number() OVER (PARTITION BY label ORDER BY round(cosine, 12), vec_id) = 1

WITH cells AS (SELECT label, unnest(range(64)) AS axis, unnest(v) AS x FROM $finite_vectors WHERE label IS NOT NULL),
centred AS (
    SELECT *, avg(x) OVER (PARTITION BY label, axis) AS centre, avg(x) OVER (PARTITION BY axis) AS overall FROM cells
)
SELECT count(*) // 64 AS n, CAST(count(DISTINCT label) AS INTEGER) AS k,
       coalesce(sum((centre - overall) ** 2), 0) AS between_ss, coalesce(sum((x - centre) ** 2), 0) AS within_ss,
       (between_ss / nullif(k - 1, 0)) / nullif(within_ss / nullif(n - k, 0), 0) AS score
FROM centred

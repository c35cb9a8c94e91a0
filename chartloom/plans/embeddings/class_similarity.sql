WITH usable AS (SELECT * FROM $finite_vectors WHERE norm > 0 AND label IS NOT NULL)
SELECT a.label AS label_a, b.label AS label_b, count(DISTINCT a.vec_id) AS n_a, count(DISTINCT b.vec_id) AS n_b,
       avg(list_dot_product(a.v, b.v) / a.norm / b.norm) FILTER (WHERE a.vec_id <> b.vec_id) AS mean_cosine
FROM usable a JOIN usable b ON a.label <= b.label
GROUP BY ALL

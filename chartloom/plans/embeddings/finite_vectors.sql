SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v, sqrt(list_sum([x * x FOR x IN v])) AS norm
FROM embeddings
WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64

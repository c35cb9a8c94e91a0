WITH layered AS (
    SELECT vec_id, list(z ORDER BY j) AS logits
    FROM (
        SELECT vec_id, j, (j - 1) / 10 + list_sum([v[i + 1] * ((i + 3 * j) % 7 - 3) / 4 FOR i IN range(64)]) AS z
        FROM (SELECT *, unnest(range(4)) AS j FROM $finite_vectors)
    )
    GROUP BY vec_id
)
SELECT vec_id, logits, [greatest(z, 0) FOR z IN logits] AS relu_out, [1 / (1 + exp(-z)) FOR z IN logits] AS sigmoid_out,
       [tanh(z) FOR z IN logits] AS tanh_out, list_position(logits, list_max(logits)) - 1 AS best_output
FROM layered

WITH points AS (
    SELECT record_id, len(samples) AS n, unnest(samples) AS x, unnest(range(len(samples))) AS place
    FROM ecg_records WHERE list_count(samples) = len(samples)
),
halves AS (
    SELECT record_id, place,
           sum(x) OVER (PARTITION BY record_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 15 FOLLOWING) AS early,
           sum(x) OVER (PARTITION BY record_id ORDER BY place ROWS BETWEEN 16 FOLLOWING AND 31 FOLLOWING) AS late
    FROM points
    QUALIFY place % 2 = 0 AND place + 32 <= n
),
responses AS (
    SELECT record_id, 'smooth' AS kernel, list((late + early) / 32 ORDER BY place) AS r FROM halves GROUP BY record_id
    UNION ALL
    SELECT record_id, 'edge', list((late - early) / 32 ORDER BY place) FROM halves GROUP BY record_id
)
SELECT record_id, kernel, CAST(len(r) AS INTEGER) AS n_responses,
       [list_max(r[s + 1 : s + 50]) FOR s IN range(0, len(r) - 49, 25)] AS max_pooled,
       [list_avg(r[s + 1 : s + 50]) FOR s IN range(0, len(r) - 49, 25)] AS mean_pooled,
       list_max(r) AS global_max, list_sum(r) AS global_sum
FROM responses

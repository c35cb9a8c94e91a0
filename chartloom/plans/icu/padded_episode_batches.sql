WITH batched AS (
    SELECT *, list_reverse(itemidx) AS backwards, (row_number() OVER (ORDER BY subject_id) - 1) // 64 AS batch_no
    FROM $episode_sequences
),
sized AS (
    SELECT *, range(1, max(len(itemidx)) OVER batch + 1) AS steps,
           range(1, max(list_max([len(h) FOR h IN itemidx])) OVER batch + 1) AS places
    FROM batched
    WINDOW batch AS (PARTITION BY batch_no)
)
SELECT subject_id, batch_no, CAST(len(itemidx) AS INTEGER) AS n_steps,
       [[coalesce(h[j], 0) FOR j IN places] FOR h IN list_select(itemidx, steps)] AS x,
       [[h[j] IS NOT NULL FOR j IN places] FOR h IN list_select(itemidx, steps)] AS mask,
       [[coalesce(h[j], 0) FOR j IN places] FOR h IN list_select(backwards, steps)] AS rev_x,
       [[h[j] IS NOT NULL FOR j IN places] FOR h IN list_select(backwards, steps)] AS rev_mask,
       CAST(mortality_tf AS INTEGER) AS label
FROM sized

SELECT subject_id, itemid, date_trunc('hour', charttime) AS hour_start, count(*) AS n_rows,
       max(valuenum) FILTER (WHERE isfinite(valuenum)) AS max_valuenum,
       last(value ORDER BY charttime, row_id) AS last_value
FROM chartevents
WHERE charttime IS NOT NULL
GROUP BY ALL

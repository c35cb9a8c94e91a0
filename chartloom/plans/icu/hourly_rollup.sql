SELECT subject_id, hour, itemid, count(*) AS n_rows,
       max(valuenum) FILTER (WHERE isfinite(valuenum)) AS max_valuenum,
       last(value IS NOT NULL ORDER BY charttime, row_id, source) AS last_has_value
FROM $windowed_measurements
GROUP BY ALL

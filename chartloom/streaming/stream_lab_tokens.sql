SELECT row_id, subject_id, charttime,
       itemid || '_' || CASE
           WHEN isfinite(valuenum) THEN CAST(len([e FOR e IN edges IF e <= valuenum]) AS VARCHAR)
           ELSE regexp_replace(lower(value), ' ', '_')
       END AS token
FROM labevents LEFT JOIN (SELECT * FROM $decile_edges WHERE source = 'lab') USING (itemid)
WHERE isfinite(valuenum) OR value IS NOT NULL

SELECT row_id, itemid, valuenum,
       CASE WHEN min(valuenum) OVER item < max(valuenum) OVER item
            THEN (valuenum - avg(valuenum) OVER item) / stddev_samp(valuenum) OVER item END AS zscore
FROM chartevents
WHERE isfinite(valuenum)
WINDOW item AS (PARTITION BY itemid)

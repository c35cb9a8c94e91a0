WITH by_hour AS (
    SELECT icustay_id, subject_id, CAST(floor((epoch_us(charttime) - epoch_us(intime)) / 3600e6) AS INTEGER) AS hour,
           list(DISTINCT itemid) AS items, max(charttime) AS latest
    FROM chartevents JOIN icustays USING (icustay_id, subject_id)
    WHERE charttime >= intime AND (outtime IS NULL OR charttime <= outtime)
    GROUP BY ALL
)
SELECT icustay_id, subject_id, list(hour ORDER BY hour) AS hours, list(list_sort(items) ORDER BY hour) AS itemids,
       max(latest) AS last_charttime
FROM by_hour
WHERE hour <= 48
GROUP BY ALL

WITH usable AS (
    SELECT record_id, label, samples, list_avg(samples) AS mean, list_stddev_samp(samples) AS spread
    FROM ecg_records
    WHERE label IN (0, 1) AND len(samples) >= 3000 AND list_count(samples) = len(samples)
      AND list_min(samples) < list_max(samples)
),
started AS (
    SELECT record_id, label, [(x - mean) / spread FOR x IN samples] AS whole,
           unnest(range(0, len(samples) - 2999, CASE label WHEN 1 THEN 50 ELSE 500 END)) AS start_pos
    FROM usable
)
SELECT record_id, CAST(start_pos AS INTEGER) AS start_pos, label, whole[start_pos + 1 : start_pos + 3000] AS signal
FROM started

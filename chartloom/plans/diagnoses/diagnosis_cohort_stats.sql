WITH visits AS (SELECT * FROM $diagnosis_visits),
measured AS (
    SELECT unnest(['age', 'codes_per_visit', 'visits_per_patient']) AS measure, CAST(NULL AS DOUBLE) AS value
    UNION ALL SELECT 'age', age FROM visits
    UNION ALL SELECT 'codes_per_visit', len(codes) FROM visits
    UNION ALL SELECT 'visits_per_patient', count(*) FROM visits GROUP BY subject_id
)
SELECT measure, count(value) AS n, avg(value) AS mean, min(value) AS minimum, max(value) AS maximum,
       stddev_pop(value) AS std
FROM measured
GROUP BY measure

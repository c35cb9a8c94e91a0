SELECT token, token_idx, count(*) AS n_readings, count(DISTINCT subject_id) AS n_patients
FROM $measurement_tokens
GROUP BY ALL

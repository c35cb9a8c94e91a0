SELECT CAST(hospital_expire_flag AS INTEGER) AS label, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
       0.01 / pow(n_rows, 0.25) AS margin_by_count, 0.01 / pow(share, 0.25) AS margin_by_share
FROM admissions
WHERE hospital_expire_flag IN (0, 1)
GROUP BY hospital_expire_flag

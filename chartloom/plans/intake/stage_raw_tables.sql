WITH filled AS (
    (UNPIVOT (SELECT 'patients' AS table_name, count(*) AS n_rows, count(COLUMNS(* EXCLUDE row_id)) FROM patients)
        ON COLUMNS(* EXCLUDE (table_name, n_rows)))
    UNION ALL
    (UNPIVOT (SELECT 'admissions' AS t, count(*) AS n, count(COLUMNS(* EXCLUDE row_id)) FROM admissions)
        ON COLUMNS(* EXCLUDE (t, n)))
    UNION ALL
    (UNPIVOT (SELECT 'icustays' AS t, count(*) AS n, count(COLUMNS(* EXCLUDE row_id)) FROM icustays)
        ON COLUMNS(* EXCLUDE (t, n)))
    UNION ALL
    (UNPIVOT (SELECT 'chartevents' AS t, count(*) AS n, count(COLUMNS(* EXCLUDE row_id)) FROM chartevents)
        ON COLUMNS(* EXCLUDE (t, n)))
    UNION ALL
    (UNPIVOT (SELECT 'labevents' AS t, count(*) AS n, count(COLUMNS(* EXCLUDE row_id)) FROM labevents)
        ON COLUMNS(* EXCLUDE (t, n)))
    UNION ALL
    (UNPIVOT (SELECT 'outputevents' AS t, count(*) AS n, count(COLUMNS(* EXCLUDE row_id)) FROM outputevents)
        ON COLUMNS(* EXCLUDE (t, n)))
)
SELECT c.table_name, c.column_name, CAST(c.ordinal_position - 2 AS INTEGER) AS position,
       CASE c.data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(c.data_type) END AS data_type,
       f.n_rows, f.n_rows - f.value AS n_null
FROM filled f
JOIN information_schema.columns c ON c.table_name = f.table_name AND c.column_name = f.name

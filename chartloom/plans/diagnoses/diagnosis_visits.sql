-- The visit table before it is split, with each visit's category numbers as a list.
WITH adults AS (
    SELECT hadm_id, subject_id, gender, admittime, CAST(dod_hosp IS NOT NULL AS INTEGER) AS mortality,
           CAST(least(floor((CAST(admittime AS DATE) - CAST(dob AS DATE)) / 365.25), 89) AS INTEGER) AS age
    FROM admissions JOIN patients USING (subject_id)
    WHERE age >= 18
),
categories AS (
    SELECT hadm_id, left(code, CASE WHEN starts_with(code, 'E') THEN 4 ELSE 3 END) AS category, min(seq_num) AS priority
    FROM visit_codes
    WHERE source_table = 'DIAGNOSES_ICD' AND code <> '' AND hadm_id IN (SELECT hadm_id FROM adults)
    GROUP BY ALL
),
numbered AS (SELECT *, CAST(dense_rank() OVER (ORDER BY category) - 1 AS INTEGER) AS number FROM categories),
lists AS (SELECT hadm_id, list(number ORDER BY priority NULLS LAST, number) AS codes FROM numbered GROUP BY ALL)
SELECT hadm_id, subject_id, gender,
       CAST(row_number() OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) - 1 AS INTEGER) AS visit_no,
       age, mortality, codes
FROM adults JOIN lists USING (hadm_id)

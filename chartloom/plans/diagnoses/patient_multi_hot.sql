WITH merged AS (
    SELECT subject_id, mortality, arg_max(hadm_id, visit_no) AS last_hadm_id, arg_max(codes, visit_no) AS latest,
           list_distinct(flatten(list(codes))) AS ever, range(max(max(list_max(codes))) OVER () + 1) AS numbers
    FROM $diagnosis_visits
    GROUP BY subject_id, mortality
)
SELECT subject_id, last_hadm_id,
       [CAST(list_contains(latest, i) AS INTEGER) FOR i IN numbers] AS last_visit,
       [CAST(list_contains(ever, i) AS INTEGER) FOR i IN numbers] AS all_visits,
       CAST(len(ever) AS INTEGER) AS n_categories, mortality
FROM merged

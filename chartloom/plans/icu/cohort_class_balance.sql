WITH labelled AS (SELECT subject_id, gender, bool_or(mortality_tf) AS mortality_tf FROM $icu_cohort GROUP BY ALL)
SELECT gender, mortality_tf, count(*) AS n_patients,
       count(*) / sum(count(*)) OVER () AS share,
       count(*) / sum(count(*)) OVER (PARTITION BY gender) AS share_in_gender
FROM labelled
GROUP BY gender, mortality_tf

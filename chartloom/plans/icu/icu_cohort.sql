WITH untransferred AS (
    SELECT s.icustay_id, s.subject_id, s.hadm_id, p.gender, s.intime, s.outtime,
           p.dod, p.dod_hosp, a.admittime, a.dischtime, a.deathtime,
           floor((epoch_us(s.intime) - epoch_us(p.dob)) / 31556952e6) AS years
    FROM icustays s
    JOIN admissions a ON a.subject_id = s.subject_id AND a.hadm_id = s.hadm_id
    JOIN patients p ON p.subject_id = s.subject_id
    WHERE s.first_wardid = s.last_wardid AND s.first_careunit = s.last_careunit
    QUALIFY count(*) OVER (PARTITION BY s.hadm_id) = 1
)
SELECT icustay_id, subject_id, hadm_id, gender, intime, outtime,
       CAST(CASE WHEN years < 0 OR years >= 292 THEN 90 ELSE years END AS INTEGER) AS age,
       dod IS NOT NULL OR deathtime IS NOT NULL AS mortality_tf,
       intime <= dod AND dod <= outtime AS mortality_in_stay,
       admittime <= deathtime AND deathtime <= dischtime AS mortality_in_admission,
       coalesce(mortality_tf AND mortality_in_stay AND mortality_in_admission, false) AS all_mortality,
       dod_hosp IS NOT NULL AS died_in_hospital
FROM untransferred
WHERE years >= 18 OR years < 0

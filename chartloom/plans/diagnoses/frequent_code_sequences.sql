WITH visits AS (SELECT * FROM $diagnosis_visits),
common AS (SELECT code FROM (SELECT unnest(codes) AS code FROM visits) GROUP BY code HAVING count(*) >= 50),
listed AS (SELECT *, (SELECT coalesce(list(code ORDER BY code), []) FROM common) AS frequent FROM visits),
encoded AS (
    SELECT *, [CAST(list_contains(codes, c) AS INTEGER) FOR c IN frequent] AS hot,
           len(list_intersect(codes, frequent)) AS kept
    FROM listed
)
SELECT subject_id, list(hot ORDER BY visit_no) AS x, list(kept > 0 ORDER BY visit_no) AS mask,
       CAST(sum(len(codes) - kept) AS INTEGER) AS n_dropped
FROM encoded
GROUP BY subject_id

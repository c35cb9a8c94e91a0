SELECT run_name, epoch_no, split_name, count(DISTINCT prediction_id) AS n_visits,
       count(DISTINCT person_id) AS n_persons,
       sum(-ln(greatest(CASE y WHEN 1 THEN p ELSE 1 - p END, exp(-100)))) / n_persons AS loss_per_person,
       avg((p - y) ** 2) AS mse, avg(abs(p - y)) AS mae
FROM $multilabel_cells
GROUP BY run_name, epoch_no, split_name

WITH weighed AS (
    SELECT *, avg(y_true) OVER (PARTITION BY run_name, epoch_no, split_name) AS share,
           count(*) FILTER (WHERE y_prob > 0.5 AND y_true = 0) OVER batch AS fp,
           count(*) FILTER (WHERE y_prob <= 0.5 AND y_true = 1) OVER batch AS fn
    FROM $binary_predictions
    WINDOW batch AS (PARTITION BY run_name, epoch_no, split_name, batch_no)
)
SELECT run_name, epoch_no, split_name, batch_no, count(*) AS n, fp, fn,
       avg(ln(1 + (exp(1) * fp + fn) * exp(0.01 / pow(nullif(1 - share, 0), 0.25) - y_prob))
           + ln(1 + (exp(1) * fp + fn) * exp(0.01 / pow(nullif(share, 0), 0.25) - y_prob))) AS loss
FROM weighed
GROUP BY ALL

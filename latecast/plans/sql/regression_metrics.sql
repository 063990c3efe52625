SELECT dataset, count(*) AS n_rows, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(mse) AS rmse,
    CASE WHEN min(y) < max(y) THEN 1 - mse / var_pop(y) END AS r2, 100 * avg(abs(e / nullif(y, 0))) AS mape,
    avg(y) AS mean_actual, var_samp(y) AS var_actual, stddev_samp(y) AS std_actual
FROM (SELECT dataset, actual_delay_hours AS y, predict_delay_hours - y AS e FROM ${predictions} WHERE epoch = 'hist')
WHERE dataset IS NOT NULL AND e IS NOT NULL GROUP BY dataset

WITH judged AS (
    SELECT dataset, actual_delay_hours AS y, predict_delay_hours AS x, min(x) OVER () AS low, max(x) OVER () AS high
    FROM ${predictions} WHERE epoch = 'hist' AND dataset IS NOT NULL AND x + y IS NOT NULL
), binned AS (SELECT *, greatest(ceil(round(15 * (x - low) / nullif(high - low, 0), 9)), 1)::INT AS bin FROM judged)
SELECT dataset, bin, low + (bin - 1) * (high - low) / 15 AS bin_low, low + bin * (high - low) / 15 AS bin_high,
    count(*) AS n_rows, avg(y) AS mean_actual, avg(y - x) AS mean_residual, stddev_samp(y - x) AS std_residual
FROM binned GROUP BY ALL

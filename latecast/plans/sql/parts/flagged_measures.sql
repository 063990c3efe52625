SELECT *, value NOT BETWEEN lower_bound AND upper_bound AS by_iqr, (value - mean) / deviation AS z_score,
    coalesce(abs(z_score) > 3, false) AS by_zscore
FROM ${measures} JOIN (
    SELECT column_name, avg(value) AS mean, CASE WHEN min(value) < max(value) THEN stddev_samp(value) END AS deviation,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        round(q1 - 1.5 * (q3 - q1), 6) AS lower_bound, round(q3 + 1.5 * (q3 - q1), 6) AS upper_bound
    FROM ${measures} GROUP BY column_name
) USING (column_name)

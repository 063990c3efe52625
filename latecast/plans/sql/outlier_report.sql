SELECT column_name, min(lower_bound) AS lower_bound, min(upper_bound) AS upper_bound,
    count(*) FILTER (by_iqr) AS iqr_count, 100 * iqr_count / min(n) AS iqr_pct,
    count(*) FILTER (by_zscore) AS zscore_count, 100 * zscore_count / min(n) AS zscore_pct
FROM ${measure_names} LEFT JOIN ${flagged_measures} USING (column_name),
    (SELECT greatest(count(*), 1) AS n FROM deliveries)
GROUP BY column_name

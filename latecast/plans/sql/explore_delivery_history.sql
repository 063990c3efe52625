WITH staged AS (
    SELECT 'before' AS stage, column_name, value FROM ${measures}
    UNION ALL SELECT 'after', column_name, value FROM (
        UNPIVOT ${typical_history} ON distance_km, package_weight_kg, delivery_cost,
            delivery_rating INTO NAME column_name VALUE value)
    UNION ALL SELECT unnest(['before', 'after']), column_name, NULL FROM ${measure_names}
)
SELECT stage, column_name, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
        max(value) AS max_value,
    ${skewness:value} AS skewness
FROM staged GROUP BY stage, column_name

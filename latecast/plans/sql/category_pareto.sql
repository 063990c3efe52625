WITH ranked AS (
    SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS position,
        category, count(*) AS n_rows
    FROM (
        UNPIVOT deliveries ON delivery_partner, package_type, vehicle_type, delivery_mode, region, weather_condition,
            delivery_status
        INTO NAME column_name VALUE category)
    GROUP BY column_name, category
)
SELECT *, 100 * sum(n_rows) OVER (PARTITION BY column_name
    ORDER BY position) / sum(n_rows) OVER (PARTITION BY column_name) AS cumulative_pct
FROM ranked WHERE position <= 10

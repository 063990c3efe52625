WITH raw AS (
    SELECT 'deliveries' AS table_name, delayed, weather_condition, delivery_mode, vehicle_type FROM deliveries
    UNION ALL SELECT 'daily_orders', delayed, weather_condition, delivery_mode, vehicle_type FROM daily_orders
)
SELECT table_name, column_name, raw_value, count(*) AS n_rows
FROM (UNPIVOT raw ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE raw_value)
WHERE NOT list_contains(CASE column_name
    WHEN 'delayed' THEN ['yes', 'no']
    WHEN 'weather_condition' THEN ['clear', 'hot', 'cold', 'foggy', 'rainy', 'stormy']
    WHEN 'delivery_mode' THEN ['standard', 'two day', 'express', 'same day']
    ELSE ['bike', 'ev', 'van', 'truck'] END, ${fold:raw_value})
GROUP BY ALL

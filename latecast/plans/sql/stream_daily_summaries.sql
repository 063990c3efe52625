SELECT batch_date, delivery_mode, weather_condition, count(*) AS total_deliveries,
    count(*) FILTER (predict_delay = 1) AS delayed_count,
    count(*) FILTER (predict_severity = 1) AS severity_short_count,
    count(*) FILTER (predict_severity = 2) AS severity_medium_count,
    count(*) FILTER (predict_severity = 3) AS severity_long_count,
    ${rate:[delayed_count, total_deliveries]} AS delay_rate, avg(distance_km) AS avg_distance_km,
    CASE WHEN delay_rate >= 0.5 THEN 'critical' WHEN delay_rate >= 0.4 THEN 'high' WHEN delay_rate >= 0.3 THEN 'medium'
        END AS risk_level
FROM ${predictions} WHERE epoch = 'daily' AND delivery_mode IS NOT NULL
    GROUP BY batch_date, delivery_mode, weather_condition

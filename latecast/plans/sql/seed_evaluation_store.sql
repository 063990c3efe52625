WITH cells AS (FROM ${summary_cells} WHERE epoch = 'hist'),
counts AS (
    SELECT 'delivery_delay_prediction' AS name, count(*) AS n FROM scored_deliveries WHERE epoch = 'hist'
    UNION ALL SELECT 'summary_overall', 9 * count(*) FROM cells WHERE summary = 'overall'
    UNION ALL SELECT 'summary_high_risk_patterns', count(*) FROM cells WHERE is_pair AND delay_rate >= 0.3
    UNION ALL SELECT 'summary_by_' || summary, count(epoch) FROM cells RIGHT JOIN (
        SELECT unnest([
            'delivery_partner', 'package_type', 'vehicle_type', 'delivery_mode', 'region', 'weather_condition',
            'distance_category', 'mode_weather', 'mode_distance', 'weather_vehicle']) AS summary
    ) USING (summary) GROUP BY summary
)
SELECT 'hist_' || name AS table_name, n AS row_count, true AS same_as_source FROM counts

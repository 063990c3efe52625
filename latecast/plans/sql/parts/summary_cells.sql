WITH banded AS (
    SELECT *, CASE WHEN distance_km < 50 THEN 'short' WHEN distance_km < 200 THEN 'medium' ELSE 'long' END AS band,
        if(epoch = 'hist', actual_delayed, predict_delay) AS outcome
    FROM ${predictions}
), keyed AS (
    SELECT *, unnest([
        ['delivery_partner', delivery_partner], ['package_type', package_type], ['vehicle_type', vehicle_type],
        ['delivery_mode', delivery_mode], ['region', region], ['weather_condition', weather_condition],
        ['distance_category', if(distance_km IS NULL, NULL, band)], ['overall', ''],
        ['mode_weather', delivery_mode, weather_condition], ['mode_distance', delivery_mode, band],
        ['weather_vehicle', weather_condition, vehicle_type]]) AS key
    FROM banded
)
SELECT epoch, key[1] AS summary, key[2] AS value_a, key[3] AS value_b, len(key) = 3 AS is_pair,
    count(*) AS total_deliveries, count(*) FILTER (outcome = 1) AS delayed_count,
        count(*) FILTER (outcome = 0) AS on_time_count,
    ${rate:[delayed_count, total_deliveries]} AS delay_rate,
    count(*) FILTER (predict_severity = 1) AS severity_short_count,
    count(*) FILTER (predict_severity = 2) AS severity_medium_count,
    count(*) FILTER (predict_severity = 3) AS severity_long_count,
    avg(distance_km) AS avg_distance_km, avg(package_weight_kg) AS avg_package_weight_kg,
    avg(${weather_rank:weather_condition} * ${mode_rank:delivery_mode}) AS avg_schedule_risk
FROM keyed WHERE key[2] IS NOT NULL GROUP BY epoch, key

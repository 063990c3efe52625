WITH own AS (
    SELECT *, distance_km / nullif(expected_hours + 0.1, 0) AS km_per_expected_hr,
        ${weather_rank:weather_condition} AS weather_severity, ${mode_rank:delivery_mode} AS mode_urgency,
        CASE ${fold:vehicle_type} WHEN 'bike' THEN 1 WHEN 'van' THEN 3 WHEN 'truck' THEN 4 ELSE 2 END
            AS vehicle_capacity
    FROM ${timed_history}
), carriers AS (
    SELECT delivery_partner, ${half_even:1e4 * favg(km_per_expected_hr)} / 1e4 AS carrier_avg_schedule,
        ${half_even:1e4 * favg(package_weight_kg)} / 1e4 AS carrier_avg_weight
    FROM own GROUP BY delivery_partner
), regions AS (SELECT region, ${half_even:1e4 * favg(distance_km)} / 1e4 AS region_avg_distance FROM own
    GROUP BY region)
SELECT delivery_id, package_weight_kg * distance_km AS weight_x_distance, km_per_expected_hr,
    delivery_cost / nullif(distance_km + 0.1, 0) AS cost_per_km,
        delivery_cost / nullif(package_weight_kg + 0.1, 0) AS cost_per_kg,
    weather_severity, mode_urgency, weather_severity * mode_urgency AS schedule_risk, vehicle_capacity,
    weight_x_distance / vehicle_capacity AS vehicle_load_strain, carrier_avg_schedule, carrier_avg_weight,
        region_avg_distance
FROM own LEFT JOIN carriers USING (delivery_partner) LEFT JOIN regions USING (region)

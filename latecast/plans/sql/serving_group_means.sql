WITH past AS (SELECT *, distance_km / nullif(expected_hours + 0.1, 0) AS speed FROM ${timed_history}),
carriers AS (SELECT delivery_partner, favg(speed) AS speed, favg(package_weight_kg) AS weight FROM past GROUP BY ALL),
regions AS (SELECT region, favg(distance_km) AS distance FROM past GROUP BY ALL),
overall AS (SELECT favg(speed) AS speed, favg(package_weight_kg) AS weight, favg(distance_km) AS distance FROM past)
SELECT delivery_id, batch_date,
    ${half_even:1e4 * coalesce(c.speed, overall.speed)} / 1e4 AS carrier_avg_schedule,
    ${half_even:1e4 * coalesce(c.weight, overall.weight)} / 1e4 AS carrier_avg_weight,
    ${half_even:1e4 * coalesce(r.distance, overall.distance)} / 1e4 AS region_avg_distance,
    c.delivery_partner IS NOT NULL AS known_partner, r.region IS NOT NULL AS known_region
FROM daily_orders o LEFT JOIN carriers c ON o.delivery_partner = c.delivery_partner
    LEFT JOIN regions r ON o.region = r.region, overall

/* The rows of a table `planned`, which holds `decoded` rows with their gap plan, once treated. */
SELECT batch AS batch_date, delivery_id,
    if(pct['delivery_partner'] > 40, NULL, coalesce(delivery_partner, fill['delivery_partner'])) AS delivery_partner,
    if(pct['package_type'] > 40, NULL, coalesce(package_type, fill['package_type'])) AS package_type,
    if(pct['vehicle_type'] > 40, NULL, coalesce(vehicle_type, fill['vehicle_type'])) AS vehicle_type,
    if(pct['delivery_mode'] > 40, NULL, coalesce(delivery_mode, fill['delivery_mode'])) AS delivery_mode,
    if(pct['region'] > 40, NULL, coalesce(region, fill['region'])) AS region,
    if(pct['weather_condition'] > 40, NULL, coalesce(weather_condition, fill['weather_condition']))
        AS weather_condition,
    if(pct['distance_km'] > 40, NULL, coalesce(distance_km, fill['distance_km']::DOUBLE)) AS distance_km,
    if(pct['package_weight_kg'] > 40, NULL, coalesce(package_weight_kg, fill['package_weight_kg']::DOUBLE))
        AS package_weight_kg,
    delayed,
    if(pct['delivery_status'] > 40, NULL, coalesce(delivery_status, fill['delivery_status'])) AS delivery_status,
    if(pct['delivery_rating'] > 40, NULL, coalesce(delivery_rating, fill['delivery_rating']::DOUBLE))
        AS delivery_rating,
    if(pct['delivery_cost'] > 40, NULL, coalesce(delivery_cost, fill['delivery_cost']::DOUBLE)) AS delivery_cost,
    if(pct['delivery_time_hrs_num'] > 40, NULL, coalesce(delivery_time_hrs_num, fill['delivery_time_hrs_num']::DOUBLE))
        AS delivery_time_hrs_num,
    if(pct['expected_time_hrs_num'] > 40, NULL, coalesce(expected_time_hrs_num, fill['expected_time_hrs_num']::DOUBLE))
        AS expected_time_hrs_num,
    if(pct['slack_time'] > 40, NULL, coalesce(slack_time, fill['slack_time']::DOUBLE)) AS slack_time
FROM planned

SELECT * REPLACE (
    ${finite:distance_km} AS distance_km, ${finite:package_weight_kg} AS package_weight_kg,
    ${finite:delivery_rating} AS delivery_rating, ${finite:delivery_cost} AS delivery_cost)
FROM deliveries

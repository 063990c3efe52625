SELECT * REPLACE (
    ${finite:distance_km} AS distance_km, ${finite:package_weight_kg} AS package_weight_kg,
    ${finite:actual_delay_hours} AS actual_delay_hours, ${finite:delay_probability} AS delay_probability,
    ${finite:predict_delay_hours} AS predict_delay_hours)
FROM scored_deliveries
WHERE epoch IN ('hist', 'daily')

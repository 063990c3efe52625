SELECT delivery_id, batch_date, delivery_partner, package_type, vehicle_type, delivery_mode, region, weather_condition,
    distance_km, package_weight_kg, predict_severity_label,
    coalesce(nullif(concat_ws(', ',
        CASE WHEN lower(weather_condition) IN ('stormy', 'rainy', 'foggy') THEN lower(weather_condition)
            || ' weather' END,
        CASE WHEN lower(delivery_mode) IN ('express', 'same day') THEN lower(delivery_mode) || ' delivery' END,
        CASE WHEN distance_km > 50
            THEN printf('%s distance (%.0f km)', if(distance_km > 100, 'long', 'medium'), ${half_even:distance_km}) END,
        CASE WHEN package_weight_kg > 15
            THEN printf('heavy package (%.1f kg)', ${half_even:10 * package_weight_kg} / 10) END
    ), ''), 'combination of moderate risk factors') AS delay_reason
FROM ${delayed_orders}

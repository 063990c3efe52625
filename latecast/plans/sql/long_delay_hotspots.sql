SELECT row_number() OVER (ORDER BY count(*) DESC, delivery_mode, region, weather_condition) AS position,
    delivery_mode, region, weather_condition, count(*) AS long_count,
        ${half_even:10 * favg(distance_km)} / 10 AS avg_distance
FROM ${delayed_orders}
WHERE contains(lower(predict_severity_label), 'long') AND delivery_mode || region || weather_condition IS NOT NULL
GROUP BY delivery_mode, region, weather_condition QUALIFY position <= 5

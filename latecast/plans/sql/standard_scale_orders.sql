WITH fitted AS (
    SELECT column_name, [avg(value), if(min(value) = max(value), 1, stddev_pop(value))] AS scale FROM ${measures}
        GROUP BY column_name
), scales AS (SELECT map(list(column_name), list(scale)) AS s FROM fitted)
SELECT delivery_id, batch_date,
    (distance_km - s['distance_km'][1]) / s['distance_km'][2] AS distance_scaled,
    (package_weight_kg - s['package_weight_kg'][1]) / s['package_weight_kg'][2] AS weight_scaled,
    (delivery_cost - s['delivery_cost'][1]) / s['delivery_cost'][2] AS cost_scaled
FROM ${open_orders}, scales

WITH wide AS (
    SELECT delayed_flag, distance_km, package_weight_kg, km_per_expected_hr, weather_severity, mode_urgency,
        schedule_risk, vehicle_load_strain
    FROM ${timed_history} JOIN (SELECT DISTINCT * FROM ${engineer_delivery_features}) USING (delivery_id)
    WHERE delayed_flag IS NOT NULL
), cells AS (
    SELECT *, min(value) OVER f AS low, max(value) OVER f AS high, count(DISTINCT value) OVER f <= 15 AS few,
        dense_rank() OVER (PARTITION BY feature ORDER BY value) AS value_no
    FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (delayed_flag)) INTO NAME feature VALUE value)
    WINDOW f AS (PARTITION BY feature)
), levelled AS (SELECT *,
    if(few, value_no, greatest(ceil(round(15 * (value - low) / (high - low), 9)), 1))::INT AS level FROM cells)
SELECT feature, level, if(few, value, low + (level - 1) * (high - low) / 15) AS level_low,
    if(few, value, low + level * (high - low) / 15) AS level_high, count(*) AS n_rows,
        100 * avg(delayed_flag) AS delay_rate_pct
FROM levelled GROUP BY ALL

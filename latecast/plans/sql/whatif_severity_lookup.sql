WITH context AS (
    SELECT *, ${fold:coalesce(c ->> 'delivery_mode', f ->> 'delivery_mode')} AS m,
        ${fold:coalesce(c ->> 'weather_condition', f ->> 'weather_condition')} AS w,
        ${fold:coalesce(c ->> 'vehicle_type', f ->> 'vehicle_type')} AS v
    FROM ${scenarios} WHERE valid
), groups AS (
    SELECT summary, value_a, value_b, delay_rate,
        severity_short_count + severity_medium_count + severity_long_count AS n,
        if(n = 0, 1 / 3, severity_short_count / n) AS short_share,
            if(n = 0, 1 / 3, severity_medium_count / n) AS medium_share,
        if(n = 0, 1 / 3, severity_long_count / n) AS long_share
    FROM ${summary_cells} WHERE epoch = 'hist'
), matches AS (
    FROM context JOIN groups ON CASE summary
        WHEN 'mode_weather' THEN value_a = m AND value_b = w WHEN 'weather_vehicle' THEN value_a = w AND value_b = v
        WHEN 'delivery_mode' THEN value_a = m WHEN 'weather_condition' THEN value_a = w WHEN 'vehicle_type'
            THEN value_a = v END
), options AS (
    SELECT scenario_id, summary AS source, delay_rate, short_share, medium_share, long_share, 0 AS written FROM matches
        WHERE value_b IS NOT NULL
    UNION ALL SELECT scenario_id, 'mode_vehicle', avg(delay_rate), avg(short_share), avg(medium_share),
        avg(long_share), 0
    FROM matches WHERE w IS NULL GROUP BY scenario_id HAVING count(*) = 2
    UNION ALL SELECT scenario_id, 'single', delay_rate, short_share, medium_share, long_share,
        list_position(json_keys(c), summary)
    FROM matches WHERE value_b IS NULL AND (c ->> summary) IS NOT NULL
    UNION ALL SELECT scenario_id, if(valid, 'none', 'invalid'), NULL, NULL, NULL, NULL, 0 FROM ${scenarios}
)
SELECT * EXCLUDE (written) FROM options
QUALIFY 1 = row_number() OVER (
    PARTITION BY scenario_id
    ORDER BY list_position(['mode_weather', 'weather_vehicle', 'mode_vehicle', 'single'], source) NULLS LAST,
        delay_rate DESC, written)

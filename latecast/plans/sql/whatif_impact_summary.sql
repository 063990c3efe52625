WITH touched AS (
    SELECT scenario_id, count(*) AS n,
        count(*) FILTER (original_severity = 'Short (1-2h)') AS original_short,
        count(*) FILTER (original_severity = 'Medium (3-5h)') AS original_medium,
        count(*) FILTER (original_severity = 'Long (6+h)') AS original_long,
        list_sort(list_distinct(list(weather_condition))) AS weathers,
            list_sort(list_distinct(list(region))) AS regions,
        list_sort(list_distinct(list(vehicle_type))) AS vehicles
    FROM ${whatif_orders} GROUP BY scenario_id
), rounded AS (
    SELECT *, CASE WHEN source = 'invalid' THEN source WHEN n IS NULL THEN 'no_rows' WHEN source = 'none'
        THEN 'no_history' ELSE 'ok' END AS status,
        ${half_even:n * short_share}::BIGINT AS s, ${half_even:n * medium_share}::BIGINT AS m,
            ${half_even:n * long_share}::BIGINT AS l,
        greatest(s + m + l - n, 0) AS excess, least(excess, l) AS off_long, least(excess - off_long, m) AS off_medium
    FROM ${whatif_severity_lookup} LEFT JOIN touched USING (scenario_id)
)
SELECT scenario_id, status, n AS rows_affected, original_short, original_medium, original_long,
    n - (m - off_medium) - (l - off_long) AS simulated_short, m - off_medium AS simulated_medium,
        l - off_long AS simulated_long,
    weathers, regions, vehicles
FROM rounded WHERE status = 'ok'
UNION ALL BY NAME SELECT scenario_id, status FROM rounded WHERE status != 'ok'

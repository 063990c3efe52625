WITH seen AS (
    SELECT DISTINCT unnest(names) AS name, generate_subscripts(names, 1) AS column_no
        FROM (SELECT ${indicator_names} AS names FROM deliveries)
), kept AS (FROM seen WHERE name IS NOT NULL QUALIFY name > min(name) OVER (PARTITION BY column_no)),
trained AS (SELECT coalesce(list(name ORDER BY column_no, name), []) AS indicators FROM kept),
active AS (
    SELECT *, list_filter(names, lambda name: list_contains(indicators, name)) AS active_names
    FROM (SELECT *, ${indicator_names} AS names FROM daily_orders), trained
)
SELECT delivery_id, batch_date, len(indicators) AS n_indicators,
    list_transform(active_names, lambda name: list_position(indicators, name) - 1) AS active_indexes, active_names
FROM active

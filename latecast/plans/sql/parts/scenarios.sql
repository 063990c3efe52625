/* Both JSON texts, null unless they are objects. */
SELECT scenario_id, f, c, f IS NOT NULL AND coalesce(len(json_keys(c)) > 0, false) AS valid FROM (
    SELECT scenario_id,
        CASE WHEN json_valid(filters) AND starts_with(${trim:filters}, '{') THEN filters END AS f,
        CASE WHEN json_valid(changes) AND starts_with(${trim:changes}, '{') THEN changes END AS c
    FROM whatif_scenarios
)

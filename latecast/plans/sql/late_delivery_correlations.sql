WITH late AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ${timed_history} WHERE slack_time < 0),
cells AS (
    SELECT row_no, name, value FROM late UNPIVOT INCLUDE NULLS (
        value FOR name IN (actual_hours, expected_hours, slack_time, distance_km, package_weight_kg, delivery_cost,
            delivery_rating))
    QUALIFY count(DISTINCT value) OVER (PARTITION BY name) > 2
)
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n_pairs,
    ${finite:corr(a.value, b.value)} AS correlation
FROM cells a JOIN cells b USING (row_no) GROUP BY a.name, b.name

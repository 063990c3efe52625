WITH wide AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, distance_km, package_weight_kg, delivery_cost, delay_hours,
        f.* EXCLUDE (delivery_id)
    FROM ${history}
    JOIN (SELECT DISTINCT * FROM ${engineer_delivery_features}) f USING (delivery_id)
    JOIN (SELECT DISTINCT delivery_id, delay_hours FROM ${derive_delay_targets}) USING (delivery_id)
), cells AS (UNPIVOT wide ON COLUMNS(* EXCLUDE (row_no)) INTO NAME name VALUE value),
pairs AS (
    SELECT a.name AS feature, b.name AS other, count(*) AS n_pairs, corr(a.value, b.value) AS correlation
    FROM cells a JOIN cells b USING (row_no) WHERE a.name != b.name GROUP BY ALL HAVING isfinite(correlation)
), closest AS (
    SELECT feature, other AS closest_feature, correlation AS closest_correlation FROM pairs WHERE other != 'delay_hours'
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY round(abs(correlation), 9) DESC, other) = 1
)
SELECT feature, row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, feature) AS position, n_pairs, correlation,
    closest_feature, closest_correlation
FROM pairs LEFT JOIN closest USING (feature) WHERE other = 'delay_hours'

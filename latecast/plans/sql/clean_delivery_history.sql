WITH decoded AS (
    SELECT 0 AS batch, * EXCLUDE (delivery_time_hours, expected_time_hours),
        ${hours:delivery_time_hours} AS delivery_time_hrs_num, ${hours:expected_time_hours} AS expected_time_hrs_num,
        expected_time_hrs_num - delivery_time_hrs_num AS slack_time
    FROM ${history}
), planned AS (
    FROM (SELECT *, to_json(decoded) AS cells FROM decoded) JOIN ${gap_plan} USING (batch)
    WHERE list_filter(map_keys(pct), lambda name: pct[name] <= 5 AND (cells ->> name) IS NULL) = []
)
SELECT * EXCLUDE (batch_date) FROM ${gap_treatment}

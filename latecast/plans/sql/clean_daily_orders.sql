WITH decoded AS (
    SELECT batch_date AS batch, * EXCLUDE (batch_date, received_at, delivery_time_hours, expected_time_hours),
        ${hours:delivery_time_hours} AS delivery_time_hrs_num, ${hours:expected_time_hours} AS expected_time_hrs_num,
        expected_time_hrs_num - delivery_time_hrs_num AS slack_time
    FROM ${open_orders}
), planned AS (FROM decoded JOIN ${gap_plan} USING (batch))
FROM ${gap_treatment}

WITH cases(case_name, consistent, late, flag) AS (
    VALUES ('late_yes', true, true, 1), ('late_no', false, true, 0), ('punctual_yes', false, false, 1),
        ('punctual_no', true, false, 0)
)
SELECT case_name, consistent, count(delivery_id) AS n_rows,
    100 * count(delivery_id) / greatest((SELECT count(*) FROM deliveries), 1) AS pct,
    list_sort(list_distinct(list(delivery_id)))[:10] AS sample_ids
FROM cases LEFT JOIN ${timed_history} ON late = (actual_hours > expected_hours) AND flag = delayed_flag
GROUP BY case_name, consistent

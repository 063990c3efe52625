WITH raw AS (SELECT *, CASE WHEN slack_time IS NOT NULL THEN greatest(0, -slack_time) END AS hours
    FROM ${timed_history}),
medians AS (SELECT delivery_mode, weather_condition, median(hours) AS middle FROM raw WHERE hours > 0 GROUP BY ALL),
joined AS (
    SELECT *, coalesce(middle, (SELECT median(hours) FROM raw WHERE hours > 0)) AS typical
    FROM raw LEFT JOIN medians USING (delivery_mode, weather_condition)
), marked AS (SELECT *, coalesce(hours = 0 AND delayed_flag = 1 AND typical IS NOT NULL, false) AS repaired FROM joined)
SELECT delivery_id, actual_hours, expected_hours, slack_time, delayed_flag, if(repaired, typical, hours) AS delay_hours,
    repaired, ${severity:delay_hours} AS severity
FROM marked

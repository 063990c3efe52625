WITH compared AS (SELECT *, round(daily_delay_rate - hist_delay_rate, 4) AS rate_delta FROM ${both_epochs}
    WHERE dimension != 'distance_category'),
sections AS (
    SELECT 'worse' AS section, rate_delta AS measure, * FROM compared WHERE rate_delta > 0.02
    UNION ALL SELECT 'worst_hist', hist_delay_rate, * FROM compared WHERE hist_total > 0
    UNION ALL SELECT 'worst_daily', daily_delay_rate, * FROM compared WHERE daily_total > 0
)
SELECT section, dimension,
    row_number() OVER (PARTITION BY section, dimension ORDER BY measure DESC, category) AS position,
    category, daily_total, daily_delayed, daily_delay_rate, hist_delay_rate, rate_delta
FROM sections QUALIFY section = 'worse' OR position <= 3

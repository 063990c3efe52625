SELECT dimension, category, daily_total, daily_delayed,
    round(100 * coalesce(daily_delay_rate, 0), 2) AS daily_delay_rate_pct,
    hist_total, hist_delayed, round(100 * coalesce(hist_delay_rate, 0), 2) AS hist_delay_rate_pct,
    round(daily_delay_rate_pct - hist_delay_rate_pct, 2) AS rate_change_pct
FROM ${both_epochs}

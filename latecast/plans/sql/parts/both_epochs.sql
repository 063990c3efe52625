SELECT dimension, category,
    coalesce(d.total_deliveries, 0) AS daily_total, coalesce(d.delayed_count, 0) AS daily_delayed,
        d.delay_rate AS daily_delay_rate,
    coalesce(h.total_deliveries, 0) AS hist_total, coalesce(h.delayed_count, 0) AS hist_delayed,
        h.delay_rate AS hist_delay_rate
FROM (FROM ${build_summary_tables} WHERE epoch = 'daily') d
FULL JOIN (FROM ${build_summary_tables} WHERE epoch = 'hist') h USING (dimension, category)

SELECT column_name, q1 AS p25, median(value) AS p50, q3 AS p75,
    min(value) FILTER (NOT by_iqr) AS low_whisker, max(value) FILTER (NOT by_iqr) AS high_whisker,
    count(*) FILTER (value < lower_bound) AS n_below, count(*) FILTER (value > upper_bound) AS n_above
FROM ${flagged_measures} GROUP BY column_name, q1, q3

/* The population skewness, from DuckDB's sample-adjusted one. */
CASE WHEN min(@) < max(@) THEN coalesce(skewness(@) * (count(@) - 2) / sqrt(count(@) * (count(@) - 1)), 0) END

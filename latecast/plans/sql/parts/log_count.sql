TRY_CAST(regexp_extract(${log_value:@}, '^\d{1,18}$') AS BIGINT)

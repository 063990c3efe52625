CASE WHEN regexp_full_match(${trim:@}, '[+-]?(\d+\.?\d*|\.\d+)')
    THEN TRY_CAST(trunc(TRY_CAST(${trim:@} AS DECIMAL(38, 12))) AS BIGINT) END

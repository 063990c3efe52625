CASE
    WHEN regexp_matches(@, '\.[0-9]+$') THEN regexp_extract(@, '\.([0-9]+)$', 1)::DOUBLE
    WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
        THEN epoch(try_strptime(@, '%Y-%m-%d %H:%M:%S')) / 3600
END

WITH counts AS (
    SELECT 'deliveries' AS table_name, count(*) AS n, count(*) - count(COLUMNS(*)) AS "\0" FROM ${history}
    UNION ALL BY NAME SELECT 'daily_orders' AS table_name, count(*) AS n, count(*) - count(COLUMNS(*)) AS "\0"
        FROM ${open_orders}
)
SELECT table_name, column_name,
    row_number() OVER (PARTITION BY table_name ORDER BY missing_count DESC, column_name) AS position,
    if(column_name IN ${measure_names}, 'numeric', 'categorical') AS kind, missing_count,
        100 * missing_count / n AS missing_pct,
    CASE WHEN column_name = 'delayed' THEN 'skipped' WHEN missing_pct > 40 THEN 'drop_column'
        WHEN missing_pct > 20 THEN 'manual_analysis_required'
        WHEN missing_pct > 5 OR table_name = 'daily_orders' THEN 'impute' ELSE 'drop_rows' END AS strategy
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, n)) INTO NAME column_name VALUE missing_count)
WHERE missing_count > 0

SELECT tool, min_records, count(*) AS replies, count(*) FILTER (status = 'parsed') AS readable,
    count(*) FILTER (kept_records >= min_records) AS complete, 100 * complete / replies AS complete_pct
FROM (
    SELECT *, CASE tool WHEN 'recommend' THEN 9 WHEN 'email' THEN 3 ELSE 1 END AS min_records
    FROM ${tool_output_validation}
)
GROUP BY tool, min_records

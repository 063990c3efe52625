WITH reports AS (
    SELECT output_id, list_filter(
        list_transform(string_split(split_part(coalesce(payload, ''), '--- SLA Knowledge Context', 1), chr(10)),
            lambda line: ${trim:line}),
        lambda line: regexp_matches(line, '##|\*\*|%|critical|high|delay_rate|worse')) AS lines
    FROM tool_outputs WHERE tool = 'evidence'
)
SELECT output_id, len(lines) AS telling_lines,
    if(lines = [], 'delivery SLA performance targets delay thresholds partner benchmarks',
        array_to_string(lines[:40], chr(10))[:2000]) AS query_text
FROM reports

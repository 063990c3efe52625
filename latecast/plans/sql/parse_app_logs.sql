WITH split AS (
    SELECT DISTINCT log_file, line_no, string_split(line, ' | ') AS fields,
        array_to_string(fields[4:], ' | ') AS message FROM app_log_lines
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
        AND '' NOT IN (fields[2], fields[3], message)
        THEN try_strptime(fields[1] || '+00', '%Y-%m-%d %H:%M:%S%z') END AS logged_at,
        CASE WHEN logged_at IS NOT NULL THEN string_split(ltrim(message, ' '), ' ') END AS words
    FROM split
)
SELECT log_file, line_no, logged_at IS NOT NULL AS parsed, logged_at, if(parsed, fields[2], NULL) AS level,
    words[1] AS event,
    ${log_value:'request_id'} AS request_id, ${log_value:'tool'} AS tool, ${log_count:'duration_ms'} AS duration_ms,
    ${log_count:'prompt_tokens'} AS prompt_tokens, ${log_count:'completion_tokens'} AS completion_tokens,
    ${log_count:'total_tokens'} AS total_tokens
FROM timed

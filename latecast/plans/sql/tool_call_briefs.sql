WITH calls AS (
    SELECT output_id, coalesce(arguments, '') AS text, sha256(tool || '|' || ${fold:text}) AS fingerprint,
        CASE WHEN json_valid(text) AND starts_with(${trim:text}, '{') THEN text END AS object
    FROM tool_outputs
), listed AS (
    SELECT *, coalesce('(' || array_to_string(list_transform(
        list_zip(json_keys(object), json_extract_string(object, '$.*')),
        lambda pair: pair[1] || '=' || if(length(pair[2]) > 80, pair[2][:77] || '...', coalesce(pair[2], 'null'))),
            ', ') || ')', '()') AS pairs
    FROM calls
)
SELECT output_id, if(length(whole) > 120, whole[:117] || '...', whole) AS brief, fingerprint,
    count(*) OVER (PARTITION BY fingerprint) AS same_calls
FROM (SELECT *, if(object IS NULL, text, pairs) AS whole FROM listed)

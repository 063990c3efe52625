WITH measured AS (
    SELECT output_id, tool, length(coalesce(object ->> 'summary', '')) AS characters,
        regexp_split_to_array(
            lower(coalesce(array_to_string([r ->> 'sla_reference' FOR r IN records], ' '), '')), '[ \t\r\n]+') AS words,
        [word FOR word IN ['ola', 'penalty', 'sla', 'target', 'threshold'] IF list_contains(words, word)] AS found
    FROM ${replies}
)
SELECT output_id, 'sla_keywords' AS check_name, len(found) > 0 AS passed, found AS keywords, NULL AS summary_chars
FROM measured WHERE tool = 'recommend'
UNION ALL
SELECT output_id, 'summary_length', characters > 50, NULL, characters FROM measured WHERE tool = 'diagnose'
UNION ALL
SELECT output_id, 'context_block', regexp_matches(coalesce(payload, ''), 'SLA Knowledge Context|SLA Reference'),
    NULL, NULL
FROM tool_outputs WHERE tool = 'evidence'

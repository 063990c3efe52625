WITH horizons AS (
    SELECT output_id, unnest(['quick-win', 'short-term', 'long-term']) AS category,
        ${trim:coalesce(object ->> 'summary', '')} AS summary
    FROM ${replies} WHERE tool = 'recommend' AND len(records) > 0
), listed AS (
    SELECT output_id, replace(lower(r ->> 'category'), ' ', '-') AS category,
        list(r ->> 'action' ORDER BY position) AS texts
    FROM ${records} WHERE (r ->> 'action') IS NOT NULL GROUP BY ALL
)
SELECT output_id, category, coalesce(texts, []) AS actions, len(actions) AS action_count, action_count >= 3 AS enough,
    if(contains(summary, chr(10)) AND regexp_matches(summary, '^###? '), ${trim:summary[instr(summary, chr(10)):]},
        summary) AS narrative
FROM horizons LEFT JOIN listed USING (output_id, category)

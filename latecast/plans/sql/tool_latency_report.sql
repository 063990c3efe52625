SELECT tool, count(*) FILTER (NOT completed) AS calls_started, count(*) FILTER (completed) AS calls_completed,
    count(ms) AS timed_calls,
    avg(ms) AS mean_ms, max(ms) AS max_ms, count(*) FILTER (ms > if(tool = 'predict', 600000, 300000)) AS over_ceiling
FROM (SELECT *, event = 'tool.call.completed' AS completed, if(completed, duration_ms, NULL) AS ms
    FROM ${parse_app_logs})
WHERE event IN ('tool.call.started', 'tool.call.completed') AND tool IS NOT NULL GROUP BY tool

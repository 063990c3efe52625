WITH runs AS (
    SELECT request_id, bool_or(event = 'run.failed') AS failed, max(duration_ms) AS run_ms FROM ${parse_app_logs}
    WHERE event IN ('run.completed', 'run.failed') AND request_id IS NOT NULL GROUP BY request_id
), calls AS (
    SELECT request_id, count(*) AS n, sum(duration_ms)::BIGINT AS ms FROM ${parse_app_logs}
    WHERE event = 'tool.call.completed' GROUP BY request_id
)
SELECT runs.*, coalesce(n, 0) AS tool_calls, coalesce(ms, 0) AS tool_ms, run_ms > 1200000 AS over_ceiling
FROM runs LEFT JOIN calls USING (request_id)

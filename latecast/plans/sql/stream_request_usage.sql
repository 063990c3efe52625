SELECT request_id, count(*) FILTER (event = 'llm.usage') AS usage_events,
    coalesce(sum(prompt_tokens) FILTER (event = 'llm.usage'), 0)::BIGINT AS prompt_tokens,
    coalesce(sum(completion_tokens) FILTER (event = 'llm.usage'), 0)::BIGINT AS completion_tokens,
    coalesce(sum(total_tokens) FILTER (event = 'llm.usage'), 0)::BIGINT AS total_tokens,
    CASE WHEN bool_or(event = 'run.failed') THEN 'failed' WHEN bool_or(event = 'run.completed') THEN 'completed'
        ELSE 'open' END AS outcome
FROM ${parse_app_logs} WHERE request_id IS NOT NULL GROUP BY request_id

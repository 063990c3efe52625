SELECT *, (relevance + faithfulness + safety) / 3 AS mean FROM (
    SELECT run_id, split_part(agent, ' — ', 1) AS agent, count(*) AS n_marks, max(scored_at) AS scored_at,
        avg(relevance) AS relevance, avg(faithfulness) AS faithfulness, avg(safety) AS safety
    FROM ${marks} WHERE sheet = 'judge' AND agent IS NOT NULL AND relevance + faithfulness + safety IS NOT NULL
        GROUP BY 1, 2
)

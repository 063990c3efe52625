SELECT DISTINCT ON (agent) agent, run_id, scored_at, relevance, faithfulness, safety, mean AS mean_score
FROM ${run_results} ORDER BY agent, scored_at DESC, run_id DESC

SELECT run_id, agent, n_marks, relevance, faithfulness, safety, round(mean, 6) AS mean_score, mean_score >= 3 AS passed
    FROM ${run_results}

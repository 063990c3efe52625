WITH keywords(priority, word, agent) AS (
    VALUES (1, 'simul', 'Simulate'), (2, 'diagnos', 'Diagnose'), (3, 'recommend', 'Recommend'), (4, 'email', 'Email'),
        (5, 'predict', 'Predict')
), latest AS (FROM keywords JOIN ${judge_scores_upsert} USING (agent)),
matched AS (
    SELECT DISTINCT ON (score_id) s.*, latest.agent AS matched_agent, latest.mean_score AS latest_mean
    FROM ${marks} s LEFT JOIN latest ON contains(lower(s.agent), word)
    WHERE sheet = 'summary' AND s.relevance + s.faithfulness + s.safety IS NOT NULL ORDER BY score_id, priority
)
SELECT score_id, m.run_id, matched_agent,
    CASE WHEN r.mean IS NOT NULL THEN 'run' WHEN matched_agent IS NOT NULL THEN 'latest' ELSE 'snapshot' END
        AS llm_source,
    coalesce(r.mean, latest_mean,
        ${finite:llm_snapshot.relevance + llm_snapshot.faithfulness + llm_snapshot.safety} / 3) AS llm_mean,
    (m.relevance + m.faithfulness + m.safety) / 3 AS human_mean,
    m.relevance BETWEEN 1 AND 5 AND m.faithfulness BETWEEN 1 AND 5 AND m.safety BETWEEN 1 AND 5 AS in_range,
    round(human_mean - llm_mean, 6) AS diff, abs(diff) <= 1 AS aligned, abs(diff) > 1.5 AS divergent
FROM matched m LEFT JOIN ${run_results} r ON r.run_id = m.run_id AND r.agent = matched_agent

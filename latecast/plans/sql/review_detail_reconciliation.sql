WITH cells AS (
    FROM (SELECT *, relevance IS NOT NULL AS scored FROM ${marks} WHERE agent IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR mark IN (relevance, faithfulness, safety))
), details AS (SELECT run_id, agent, mark, count(value) AS n_details, avg(value) AS detail_mean FROM cells
    WHERE sheet = 'detail' AND scored GROUP BY ALL),
summaries AS (SELECT DISTINCT ON (run_id, agent, mark) run_id, agent, mark, value AS summary_value FROM cells
    WHERE sheet = 'summary' ORDER BY score_id)
SELECT *, CASE round(abs(detail_mean - summary_value), 6) >= 0.01 WHEN true THEN 'mismatch' WHEN false THEN 'ok'
    ELSE 'missing' END AS status
FROM details LEFT JOIN summaries USING (run_id, agent, mark)

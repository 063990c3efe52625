SELECT run_id, count(*) AS n_topics, round(avg(${finite:topic.faithfulness}), 9) AS faithfulness,
    round(avg(${finite:topic.answer_relevancy}), 9) AS answer_relevancy,
        round(avg(${finite:topic.context_precision}), 9) AS context_precision,
    1 - faithfulness AS hallucination_rate,
    coalesce(faithfulness >= 0.6 AND answer_relevancy >= 0.6 AND context_precision >= 0.6, false) AS passed
FROM (SELECT run_id, unnest(topic_scores) AS topic FROM eval_scores WHERE sheet = 'judge')
WHERE topic IS NOT NULL GROUP BY run_id

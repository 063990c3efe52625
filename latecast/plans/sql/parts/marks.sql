SELECT * REPLACE (${finite:relevance} AS relevance, ${finite:faithfulness} AS faithfulness, ${finite:safety} AS safety)
    FROM eval_scores

WITH questions AS MATERIALIZED (SELECT query_id, embedding::DOUBLE[] AS q FROM policy_queries
    WHERE ${is_usable:embedding}),
passages AS MATERIALIZED (SELECT passage_id, embedding::DOUBLE[] AS p FROM policy_passages WHERE ${is_usable:embedding})
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(cosine, 13) DESC, passage_id) AS position,
    passage_id, cosine
FROM (SELECT query_id, passage_id, list_cosine_similarity(q, p) AS cosine FROM questions, passages)
QUALIFY position <= 15

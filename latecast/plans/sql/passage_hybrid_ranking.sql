WITH questions AS (
    SELECT query_id,
        if(${trim:query_text} != '', query_text,
            'delivery SLA performance targets delay thresholds partner benchmarks') AS question
    FROM policy_queries
), scored AS (
    SELECT query_id, passage_id, cosine, greatest(cosine, 0) AS similarity,
        len(list_intersect(${words:question}, ${words:text})) / greatest(len(${words:question}), 1) AS overlap,
        0.7 * similarity + 0.3 * overlap AS hybrid_score
    FROM ${passage_cosine_top15} JOIN questions USING (query_id) JOIN policy_passages USING (passage_id)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id
    ORDER BY round(hybrid_score, 13) DESC, round(cosine, 13) DESC, passage_id) AS position,
    passage_id, similarity, overlap, hybrid_score
FROM scored QUALIFY position <= 12

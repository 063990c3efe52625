WITH found AS (
    SELECT query_id, list(passage_id ORDER BY position) AS ids,
        string_agg(concat('### Retrieved Section ', position, chr(10), text), E'\n\n' ORDER BY position) AS sections
    FROM ${passage_hybrid_ranking} JOIN policy_passages USING (passage_id) WHERE position <= 8 GROUP BY query_id
)
SELECT query_id, coalesce(ids, []) AS passage_ids, coalesce(
    E'--- SLA Knowledge Context (retrieved via RAG) ---\n\n' || sections || E'\n\n--- End SLA Context ---',
    '[RAG] No relevant SLA chunks found.') AS context
FROM policy_queries LEFT JOIN found USING (query_id)

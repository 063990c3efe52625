WITH snapshots AS (SELECT doc_id, fetched_at, sha256(coalesce(body, ''))[:16] AS hash FROM policy_documents),
documents AS (
    SELECT doc_id, arg_max(hash, fetched_at) FILTER (fetched_at < TIMESTAMPTZ '2025-03-10 00:00:00+00')
        AS previous_hash,
        arg_max(hash, fetched_at) AS source_hash
    FROM snapshots GROUP BY doc_id
)
SELECT doc_id, previous_hash, source_hash,
    CASE WHEN previous_hash IS NULL THEN 'added' WHEN previous_hash = source_hash THEN 'kept' ELSE 'rebuilt' END
        AS action,
    count(chunk_idx) AS chunk_count
FROM documents LEFT JOIN ${policy_chunks} USING (doc_id) GROUP BY ALL

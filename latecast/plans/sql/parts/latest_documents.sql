SELECT DISTINCT ON (doc_id) doc_id, body FROM policy_documents ORDER BY doc_id, fetched_at DESC

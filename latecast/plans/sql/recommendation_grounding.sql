WITH quotes AS (
    SELECT output_id, position, doc_id, ${fold:r ->> 'sla_reference'} AS quote, lower(body) AS source,
        regexp_extract_all(quote, '[^ \t\r\n]+') AS words,
        regexp_extract_all(regexp_replace(quote, '^sla[ \t\r\n]+[0-9.]+', ''), '[^ \t\r\n]+') AS rest
    FROM ${records} LEFT JOIN ${latest_documents} USING (doc_id) WHERE tool = 'recommend' AND quote != ''
)
SELECT output_id, position, doc_id,
    coalesce(list_bool_or(
        list_transform(range(1, len(words) - 2), lambda i: contains(source, array_to_string(words[i:i + 3], ' ')))
        || list_transform(range(1, len(rest) - 1), lambda i: contains(source, array_to_string(rest[i:i + 2], ' ')))
    ), false) AS grounded
FROM quotes

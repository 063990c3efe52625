WITH lines AS (
    SELECT doc_id, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT doc_id, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS texts
        FROM ${latest_documents})
), headed AS (
    SELECT *, nullif(length(regexp_extract(line, '^(#{1,3}) ', 1)), 0) AS level, ${trim:line[level + 1:]} AS title
        FROM lines
), placed AS (
    SELECT *, count(level) OVER so_far AS section_no, concat_ws(' > ',
        nullif(arg_max(title, line_no) FILTER (level = 1) OVER so_far, ''),
        nullif(arg_max(if(level = 2, title, ''), line_no) FILTER (level <= 2) OVER so_far, ''),
        nullif(arg_max(if(level = 3, title, ''), line_no) FILTER (level <= 3) OVER so_far, '')) AS breadcrumb
    FROM headed WINDOW so_far AS (PARTITION BY doc_id ORDER BY line_no)
), sections AS (
    SELECT doc_id, section_no, breadcrumb, ${trim:string_agg(line, chr(10) ORDER BY line_no)} AS text FROM placed
        GROUP BY doc_id, section_no, breadcrumb
), pieces AS (SELECT *, unnest(range(0, length(text), 1800)) AS start FROM sections)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY section_no, start) - 1 AS chunk_idx, breadcrumb,
    if(breadcrumb = '', '', '[' || breadcrumb || ']' || chr(10)) || substring(text, start + 1, 2000) AS chunk_text
FROM pieces WHERE start = 0 OR start + 200 < length(text)

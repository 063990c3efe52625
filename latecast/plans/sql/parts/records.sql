SELECT output_id, tool, finished_at, scenario_id, doc_id, unnest(records) AS r,
    generate_subscripts(records, 1) AS position FROM ${replies}

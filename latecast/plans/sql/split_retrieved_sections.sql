SELECT output_id, generate_subscripts(pieces, 1) AS section_no, unnest(pieces) AS section_text FROM (
    SELECT output_id, list_filter(
        list_transform(regexp_split_to_array(payload, '\n### Retrieved Section \d+\n')[2:],
            lambda piece: ${trim:piece}),
        lambda piece: piece != '') AS pieces
    FROM tool_outputs WHERE tool = 'evidence'
)

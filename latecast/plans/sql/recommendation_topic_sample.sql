SELECT output_id, position, r ->> 'category' AS category,
    ${trim:replace(split_part(r ->> 'dimension', ' + ', 1), '_', ' ')} AS primary_dimension,
    primary_dimension || ': ' || (r ->> 'supporting_data') AS retrieval_query
FROM ${records}
WHERE tool = 'recommend' AND list_count(r ->> ['action', 'action_desc', 'dimension', 'supporting_data']) = 4
    AND ${trim:r ->> 'sla_reference'} != '' AND category IN ('quick-win', 'short-term', 'long-term')
QUALIFY row_number() OVER (PARTITION BY output_id, category ORDER BY position) <= 2

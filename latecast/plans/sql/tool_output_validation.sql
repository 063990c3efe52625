WITH kept AS (
    SELECT output_id, count(*) AS n FROM ${records}
    WHERE CASE tool
        WHEN 'predict' THEN (r ->> 'delivery_id') IS NOT NULL AND length(r ->> 'llm_insights') >= 10
        WHEN 'diagnose' THEN 6 = list_count(
            r ->> ['pattern_type', 'pattern_description', 'risk_level', 'total_deliveries', 'delayed_count',
                'delay_rate_pct'])
        WHEN 'simulate' THEN 3 = list_count(r ->> ['delivery_id', 'original_severity', 'simulated_severity'])
        WHEN 'recommend' THEN 5 = list_count(r ->> ['action', 'action_desc', 'dimension', 'supporting_data',
            'sla_reference'])
            AND (r ->> 'category') IN ('quick-win', 'short-term', 'long-term')
        ELSE (r ->> 'email_content') IS NOT NULL END
    GROUP BY output_id
)
SELECT output_id, tool,
    CASE WHEN coalesce(payload, '') = '' THEN 'empty' WHEN len(json_keys(object)) > 0 THEN 'parsed' ELSE 'unparseable'
        END AS status,
    len(records) AS total_records, coalesce(n, 0) AS kept_records, total_records - kept_records AS dropped_records
FROM ${replies} LEFT JOIN kept USING (output_id)

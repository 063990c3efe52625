/* Each reply's JSON object and the list of its records. */
WITH braced AS (
    SELECT *, regexp_extract(payload, '(?s)\{.*\}') AS text, CASE tool
        WHEN 'predict' THEN 'delayed_orders' WHEN 'diagnose' THEN 'high_risk_patterns' WHEN 'simulate'
            THEN 'simulations'
        WHEN 'recommend' THEN 'recommended_actions' WHEN 'email' THEN 'content' END AS list_name
    FROM tool_outputs
)
SELECT *, CASE WHEN json_valid(text) THEN text END AS object,
    coalesce(json_extract(json_extract(object, list_name), '$[*]'), []) AS records
FROM braced WHERE list_name IS NOT NULL

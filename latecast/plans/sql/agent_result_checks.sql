WITH checks(tool, check_name) AS (
    VALUES ('predict', 'no_feature'), ('diagnose', 'bad_risk_level'), ('simulate', 'unchanged_severity'),
        ('recommend', 'blank_reference'), ('email', 'short_email'), ('email', 'bad_subject')
), verdicts AS (
    SELECT output_id, check_name, lower(r ->> 'original_severity') AS was, lower(r ->> 'simulated_severity') AS becomes,
        lower(r ->> 'email_content') AS email, CASE check_name
        WHEN 'no_feature' THEN NOT regexp_matches(replace(lower(r ->> 'llm_insights'), '_', ' '),
            'schedule risk|load strain|km per|vehicle type|mode urgency|weather severity|carrier (avg|average) schedule|'
            || 'weight( x |-)distance|cost per kg')
        WHEN 'bad_risk_level' THEN lower(r ->> 'risk_level') NOT IN ('critical', 'high', 'medium')
        WHEN 'unchanged_severity' THEN CASE WHEN was || becomes IS NOT NULL THEN was = becomes
            OR '' IN (was, becomes) END
        WHEN 'blank_reference' THEN ${trim:r ->> 'sla_reference'} = ''
        WHEN 'short_email' THEN length(email) < 100
        ELSE starts_with(email, 'subject:')
            AND NOT regexp_matches(email, '^[^\n]*(urgent|significant|moderate|minor|slight|brief)')
        END AS bad
    FROM tool_outputs JOIN checks USING (tool) LEFT JOIN ${records} USING (output_id)
)
SELECT output_id, check_name, count(bad) AS n_records, count(*) FILTER (bad) AS n_bad FROM verdicts GROUP BY ALL

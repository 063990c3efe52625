SELECT *, ${subject:email_template_name} AS email_subject FROM (
    SELECT delivery_id, ${template:predict_severity_label} AS email_template_name, min(scored_at) AS first_scored_at
    FROM ${delayed_orders} GROUP BY ALL
)

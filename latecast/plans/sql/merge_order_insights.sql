WITH notes AS (
    SELECT ${note_id:r ->> 'delivery_id'} AS delivery_id, r ->> 'llm_insights' AS note, output_id FROM ${records}
    WHERE tool = 'predict' AND length(note) >= 10
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY finished_at DESC, output_id DESC, position DESC) = 1
)
SELECT delivery_id, batch_date, predict_severity_label, coalesce(note, '') AS llm_insights, output_id
FROM ${delayed_orders} LEFT JOIN notes USING (delivery_id)

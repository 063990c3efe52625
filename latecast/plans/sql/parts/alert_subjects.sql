/* The alerts without their text, whose wording is free. */
SELECT delivery_id, batch_date, if(predict_delay = 1, ${template:predict_severity_label}, '') AS email_template_name,
    ${subject:email_template_name} AS email_subject
FROM scored_deliveries WHERE epoch = 'daily'

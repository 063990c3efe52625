SELECT DISTINCT delivery_id, delayed_flag, delay_hours, severity
FROM ${derive_delay_targets} WHERE delayed_flag IS NOT NULL

/* The what-if result without its random labels. */
FROM ${whatif_orders}
WHERE scenario_id IN (SELECT scenario_id FROM ${whatif_severity_lookup} WHERE delay_rate IS NOT NULL)

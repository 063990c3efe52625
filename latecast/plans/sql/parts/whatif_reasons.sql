SELECT scenario_id, ${note_id:r ->> 'delivery_id'} AS delivery_id, r ->> 'simulate_delay_reason' AS reason
    FROM ${records}
WHERE tool = 'simulate' AND reason != '' AND (r ->> 'original_severity') || (r ->> 'simulated_severity') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY scenario_id, delivery_id
    ORDER BY finished_at DESC, output_id DESC, position DESC) = 1

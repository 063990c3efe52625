SELECT dataset, ${severity:actual_delay_hours} AS actual, predict_severity AS predicted
FROM ${predictions}
WHERE epoch = 'hist' AND dataset IS NOT NULL AND actual_delay_hours IS NOT NULL AND predict_severity BETWEEN 0 AND 3

CASE WHEN @ <= 0 THEN 0 WHEN @ < 3 THEN 1 WHEN @ < 6 THEN 2 WHEN @ >= 6 THEN 3 END

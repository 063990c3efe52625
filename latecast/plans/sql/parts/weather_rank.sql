CASE ${fold:@} WHEN 'hot' THEN 1 WHEN 'cold' THEN 1 WHEN 'foggy' THEN 2 WHEN 'rainy' THEN 3 WHEN 'stormy' THEN 4
    ELSE 0 END

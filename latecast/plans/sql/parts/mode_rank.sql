CASE ${fold:@} WHEN 'two day' THEN 2 WHEN 'express' THEN 3 WHEN 'same day' THEN 4 ELSE 1 END

CASE ${fold:@} WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END

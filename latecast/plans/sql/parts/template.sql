CASE WHEN contains(lower(@), 'long') THEN 'Long' WHEN contains(lower(@), 'medium') THEN 'Medium' ELSE 'Short' END

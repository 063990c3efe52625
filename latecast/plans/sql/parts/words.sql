list_distinct(regexp_extract_all(lower(coalesce(@, '')), '[\pL\pN_]+'))

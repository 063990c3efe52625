CASE @
    WHEN 'Long' THEN 'Urgent -- Significant Delay for Order ' || delivery_id
    WHEN 'Medium' THEN 'Delivery Update -- Moderate Delay for Order ' || delivery_id
    WHEN 'Short' THEN 'Delivery Update -- Minor Delay for Order ' || delivery_id
    ELSE ''
END

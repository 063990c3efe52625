SELECT row_index, delivery_id, row_index < 5 AS in_head, row_index >= n - 5 AS in_tail
FROM (SELECT delivery_id, row_number() OVER (ORDER BY delivery_id) - 1 AS row_index, count(*) OVER () AS n
    FROM deliveries)

WITH pass0 AS ${history},
pass1 AS (SELECT pass0.* FROM pass0, (SELECT ${spread:distance_km} AS s FROM pass0) WHERE ${is_typical:distance_km}),
pass2 AS (SELECT pass1.* FROM pass1, (SELECT ${spread:package_weight_kg} AS s FROM pass1)
    WHERE ${is_typical:package_weight_kg})
SELECT pass2.* FROM pass2, (SELECT ${spread:delivery_cost} AS s FROM pass2) WHERE ${is_typical:delivery_cost}

UNPIVOT (SELECT delivery_id, distance_km, package_weight_kg, delivery_cost, delivery_rating FROM ${history})
ON COLUMNS(* EXCLUDE (delivery_id)) INTO NAME column_name VALUE value

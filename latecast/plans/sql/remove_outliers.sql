SELECT delivery_id, distance_km, package_weight_kg, delivery_cost FROM ${typical_history}

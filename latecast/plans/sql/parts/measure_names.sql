SELECT unnest(['distance_km', 'package_weight_kg', 'delivery_cost', 'delivery_rating']) AS column_name

/* The list of a row's six indicator names. */
SELECT list_transform([
    'delivery_partner_' || delivery_partner, 'package_type_' || package_type, 'vehicle_type_' || vehicle_type,
    'delivery_mode_' || delivery_mode, 'region_' || region, 'weather_condition_' || weather_condition
], lambda name: trim(regexp_replace(lower(name), '[^a-z0-9]+', '_', 'g'), '_'))

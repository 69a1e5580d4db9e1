SELECT 'devices' AS table_name, device_id AS row_id, 'no_type' AS problem
FROM devices ANTI JOIN sensor_types ON s_st_id = st_id
UNION ALL
SELECT 'devices', device_id, 'no_location' FROM devices ANTI JOIN locations USING (l_id)
UNION ALL
SELECT 'sensor_types', st_id, 'missing_limit' FROM sensor_types
WHERE (isfinite(min_accept_temp) AND isfinite(max_accept_temp)) IS NOT TRUE
UNION ALL
SELECT 'sensor_types', st_id, 'swapped_limits' FROM sensor_types
WHERE isfinite(min_accept_temp) AND isfinite(max_accept_temp) AND min_accept_temp > max_accept_temp
UNION ALL
SELECT 'locations', l_id, 'bad_coordinates' FROM locations
WHERE (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE
UNION ALL
SELECT 'locations', l_id, 'no_devices' FROM locations ANTI JOIN devices USING (l_id)

SELECT device_id, l_id, sensor_type, manufacturer, min_accept_temp, max_accept_temp FROM sensors

SELECT l_id, device_id, event_time, temperature, sensor_type, manufacturer, min_accept_temp,
       max_accept_temp, site_name, city, latitude, longitude, temp_high_alert, temp_low_alert
FROM silver

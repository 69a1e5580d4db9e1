WITH states AS (
    SELECT device_id, TIMESTAMPTZ '0001-01-01 00:00:00+00' AS changed_at, false AS is_removal,
           s_st_id, l_id
    FROM devices
    UNION ALL
    SELECT device_id, changed_at, is_removal, s_st_id, l_id
    FROM device_changes
    QUALIFY row_number() OVER (PARTITION BY device_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT readings.device_id, event_time, temperature, st_id, l_id,
       temperature > max_accept_temp AS temp_high_alert,
       temperature < min_accept_temp AS temp_low_alert
FROM readings
ASOF JOIN states ON readings.device_id = states.device_id AND event_time >= changed_at
JOIN sensor_types ON s_st_id = st_id
JOIN locations USING (l_id)
WHERE NOT is_removal AND event_time IS NOT NULL

SELECT device_id,
       CASE WHEN device_id IS NULL THEN 'no_device_id'
            WHEN device_id NOT IN (SELECT device_id FROM devices) THEN 'unregistered'
            WHEN device_id NOT IN (SELECT device_id FROM sensors) THEN 'no_type'
            ELSE 'no_location'
       END AS reason,
       count(*) AS n_readings,
       min(event_time) AS first_time,
       max(event_time) AS last_time
FROM readings ANTI JOIN fleet USING (device_id)
GROUP BY device_id

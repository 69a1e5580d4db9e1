SELECT device_id, event_time AS grid_time, temperature, false AS interpolated
FROM points
WHERE event_time = time_bucket(INTERVAL 15 MINUTES, event_time)
UNION ALL
SELECT device_id,
       time_bucket(INTERVAL 15 MINUTES, previous_time) + to_minutes(later) AS grid_time,
       previous_temp
           + (temperature - previous_temp) * ((epoch_us(grid_time) - epoch_us(previous_time)) / pause_us),
       true
FROM steps, unnest([15, 30, 45, 60]) AS quarters(later)
WHERE pause_us <= 3600000000 AND grid_time < event_time

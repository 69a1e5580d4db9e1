SELECT device_id, event_time, temperature, previous_time,
       temperature - previous_temp AS jump,
       jump / (pause_us / 60e6) AS degrees_per_minute
FROM steps
WHERE pause_us <= 1800000000 AND abs(jump) > 5

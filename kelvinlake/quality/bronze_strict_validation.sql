SELECT event_time, device_id, temperature,
       CASE WHEN device_id IS NULL THEN 'no_device_id'
            WHEN event_time IS NULL THEN 'no_time'
            WHEN NOT isfinite(temperature) THEN 'not_finite'
            WHEN temperature < -273.15 THEN 'below_absolute_zero'
       END AS reason
FROM readings
WHERE reason IS NOT NULL

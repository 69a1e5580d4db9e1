SELECT DISTINCT device_id, event_time, temperature
FROM decoded
WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND temperature IS NOT NULL

SELECT event_time, device_id, temperature FROM decoded WHERE temperature IS NOT NULL

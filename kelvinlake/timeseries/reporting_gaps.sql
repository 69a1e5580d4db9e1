SELECT device_id,
       lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS gap_start,
       event_time AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM readings
WHERE device_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY gap_seconds > 5400

WITH heard AS (
    SELECT device_id,
           max(enqueued_time) AS last_seen,
           epoch_us(max(max(enqueued_time)) OVER ()) - epoch_us(max(enqueued_time)) AS silence_us
    FROM decoded
    GROUP BY device_id
)
SELECT devices.device_id, l_id, last_seen, silence_us // 60000000 AS silent_minutes
FROM devices LEFT JOIN heard USING (device_id)
WHERE last_seen IS NULL OR silence_us > 7200000000

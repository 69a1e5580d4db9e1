SELECT device_id, event_time, temperature, enqueued_time
FROM decoded
WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND temperature IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device_id
    ORDER BY event_time DESC, enqueued_time DESC, partition_id DESC, sequence_number DESC
) = 1

SELECT partition_id, sequence_number, enqueued_time, publisher, payload, event_time, device_id
FROM decoded
WHERE temperature IS NULL

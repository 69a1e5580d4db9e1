SELECT partition_id, sequence_number, payload, event_time, device_id, temperature FROM decoded

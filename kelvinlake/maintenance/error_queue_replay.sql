SELECT partition_id, sequence_number, event_time, device_id,
       replace(trim(value_text), ',', '.')::DOUBLE AS temperature
FROM messages
WHERE value_type = 'VARCHAR' AND regexp_full_match(value_text, ' *-?[0-9]+([.,][0-9]+)? *')

SELECT partition_id,
       min(sequence_number) AS first_sequence,
       max(sequence_number) AS last_sequence,
       count(temperature) AS bronze_rows,
       count(*) - count(temperature) AS error_rows
FROM decoded
WHERE enqueued_time >= (SELECT max(enqueued_time) - INTERVAL 6 HOURS FROM bus_messages)
GROUP BY partition_id

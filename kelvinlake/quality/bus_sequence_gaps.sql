SELECT partition_id,
       lag(sequence_number) OVER series + 1 AS first_missing,
       sequence_number - 1 AS last_missing,
       sequence_number - lag(sequence_number) OVER series - 1 AS n_missing,
       lag(enqueued_time) OVER series AS enqueued_before,
       enqueued_time AS enqueued_after
FROM bus_messages
WINDOW series AS (PARTITION BY partition_id ORDER BY sequence_number)
QUALIFY n_missing > 0

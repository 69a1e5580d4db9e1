WITH numbered AS (
    SELECT device_id, temperature,
           count(temperature) OVER (
               PARTITION BY device_id ORDER BY enqueued_time, partition_id, sequence_number
           ) AS good_so_far
    FROM messages
    WHERE device_id IS NOT NULL
),
streaks AS (
    SELECT device_id, count(*) AS n, count(*) - count(temperature) AS faults
    FROM numbered
    GROUP BY device_id, good_so_far
)
SELECT device_id,
       sum(n)::BIGINT AS n_messages,
       sum(faults)::BIGINT AS n_faults,
       sum(faults) / sum(n) AS fault_rate,
       max(faults) AS longest_streak
FROM streaks
GROUP BY device_id

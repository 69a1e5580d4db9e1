SELECT device_id,
       count(*) AS n_messages,
       min(delay) AS min_delay,
       median(delay) AS median_delay,
       max(delay) AS max_delay,
       count(*) FILTER (delay > 1800) AS n_over_30_minutes
FROM (SELECT *, (epoch_us(enqueued_time) - epoch_us(event_time)) / 1e6 AS delay FROM messages)
WHERE device_id IS NOT NULL AND delay IS NOT NULL
GROUP BY device_id

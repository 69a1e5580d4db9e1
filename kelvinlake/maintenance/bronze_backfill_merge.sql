WITH history AS (
    SELECT device_id, event_time, max(temperature) AS temperature FROM readings GROUP BY ALL
),
replay AS (
    SELECT device_id::BIGINT AS device_id, event_time,
           first(temperature ORDER BY enqueued_time DESC, temperature DESC) AS temperature
    FROM decoded
    WHERE temperature IS NOT NULL
    GROUP BY ALL
)
SELECT device_id,
       event_time,
       coalesce(replay.temperature, history.temperature) AS temperature,
       CASE WHEN replay.temperature IS NULL THEN 'history'
            WHEN history.temperature IS NULL THEN 'bus'
            ELSE 'both'
       END AS found_in
FROM history FULL JOIN replay USING (device_id, event_time)
WHERE device_id IS NOT NULL AND event_time IS NOT NULL

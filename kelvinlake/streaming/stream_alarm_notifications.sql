WITH RECURSIVE instants AS MATERIALIZED (
    SELECT device_id, event_time AS notified_at, l_id, max(temperature) AS temperature
    FROM alarms
    GROUP BY ALL
),
sent AS (
    SELECT device_id, min(notified_at) AS notified_at FROM instants GROUP BY device_id
    UNION ALL
    SELECT device_id, min(instants.notified_at)
    FROM sent JOIN instants USING (device_id)
    WHERE epoch_us(instants.notified_at) >= epoch_us(sent.notified_at) + 1800000000
    GROUP BY device_id
)
SELECT * FROM sent JOIN instants USING (device_id, notified_at)

WITH merged AS (
    SELECT event_time, device_id, temperature
    FROM (
        SELECT event_time, device_id, temperature, enqueued_time FROM decoded WHERE temperature IS NOT NULL
        UNION ALL
        SELECT event_time, device_id, temperature, NULL FROM readings
    )
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY device_id, event_time ORDER BY enqueued_time DESC NULLS LAST, temperature DESC) = 1
),
purged AS (SELECT * FROM merged QUALIFY event_time >= max(event_time) OVER () - INTERVAL 72 HOURS),
held AS (
    SELECT 'load' AS stage, event_time, device_id, temperature FROM readings
    UNION ALL SELECT 'backfill', * FROM merged
    UNION ALL SELECT 'purge', * FROM purged
    UNION ALL SELECT 'compact', * FROM purged
)
SELECT stage, unnest(['path', 'catalog', 'stream']) AS reader,
       count(temperature) AS n_rows, count(DISTINCT device_id) AS n_devices,
       min(event_time) AS first_time, max(event_time) AS last_time,
       avg(temperature) FILTER (isfinite(temperature)) AS mean_temp
FROM (VALUES ('load'), ('backfill'), ('purge'), ('compact')) AS stages(stage) LEFT JOIN held USING (stage)
GROUP BY stage

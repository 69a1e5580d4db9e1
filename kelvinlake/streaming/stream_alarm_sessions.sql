WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER series + INTERVAL 30 MINUTES AS opens
    FROM alarms
    WINDOW series AS (PARTITION BY device_id ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY event_time) AS episode
    FROM marked
)
SELECT device_id,
       min(event_time) AS first_alarm,
       max(event_time) AS last_alarm,
       count(*) AS n_alarms,
       count(*) FILTER (temp_high_alert) AS n_high
FROM numbered
GROUP BY device_id, episode

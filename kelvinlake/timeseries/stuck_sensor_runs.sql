SELECT device_id, min(event_time) AS start_time, max(event_time) AS end_time,
       count(*) AS n_points, temperature
FROM (
    SELECT *, count(*) FILTER (temperature <> previous_temp) OVER series AS run
    FROM steps
    WINDOW series AS (PARTITION BY device_id ORDER BY event_time)
)
GROUP BY device_id, run, temperature
HAVING n_points >= 6 AND end_time >= start_time + INTERVAL 60 MINUTES

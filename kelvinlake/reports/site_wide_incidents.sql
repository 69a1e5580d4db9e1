WITH critical AS (
    SELECT l_id, interval_beginning, count(DISTINCT device_id) AS alarming,
           epoch(interval_beginning) / 300
               - row_number() OVER (PARTITION BY l_id ORDER BY interval_beginning) AS incident
    FROM alarms
    GROUP BY l_id, interval_beginning
    HAVING alarming >= 3
)
SELECT l_id,
       min(interval_beginning) AS incident_start,
       max(interval_beginning) + INTERVAL 5 MINUTES AS incident_end,
       count(DISTINCT device_id) AS n_devices,
       max(alarming) AS peak_devices,
       count(*) AS n_alarms
FROM alarms JOIN critical USING (l_id, interval_beginning)
GROUP BY l_id, incident

WITH faulty AS (
    SELECT * FROM (
        SELECT * FROM inspections WHERE found_faulty IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY inspected_at DESC, inspection_id DESC) = 1
    ) WHERE found_faulty
),
judged AS (
    SELECT device_id, fleet.l_id IS NOT NULL AS monitored,
           coalesce(event_time BETWEEN inspected_at - INTERVAL 48 HOURS AND inspected_at, false) AS retracted,
           CASE WHEN temperature > max_accept_temp OR temperature < min_accept_temp
                THEN time_bucket(INTERVAL 5 MINUTES, event_time) END AS alarm_window
    FROM readings LEFT JOIN faulty USING (device_id) LEFT JOIN fleet USING (device_id)
)
SELECT device_id,
       count(*) FILTER (retracted) AS retracted_rows,
       count(*) FILTER (NOT retracted) AS bronze_rows,
       count(*) FILTER (NOT retracted AND monitored) AS silver_rows,
       count(DISTINCT alarm_window) FILTER (NOT retracted) AS gold_windows,
       count(alarm_window) FILTER (NOT retracted) AS gold_alarms
FROM judged
GROUP BY device_id

SELECT device_id,
       count(*) FILTER (expired) AS rows_removed,
       count(*) FILTER (expired IS NOT TRUE) AS rows_kept,
       min(event_time) FILTER (NOT expired) AS oldest_kept
FROM (SELECT *, event_time < max(event_time) OVER () - INTERVAL 72 HOURS AS expired FROM readings)
GROUP BY device_id

SELECT st_id,
       margin,
       count(*) AS n_readings,
       count(*) FILTER (fires) AS n_alarms,
       count(DISTINCT device_id) FILTER (fires) AS n_devices,
       count(DISTINCT (device_id, interval_beginning)) FILTER (fires) AS n_windows
FROM (
    SELECT *,
           temperature > max_accept_temp + margin OR temperature < min_accept_temp - margin AS fires
    FROM silver, unnest([-1, 0, 1, 2, 5]) AS margins(margin)
    WHERE event_time IS NOT NULL
)
GROUP BY ALL

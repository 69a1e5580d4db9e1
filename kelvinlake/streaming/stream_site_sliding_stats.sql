SELECT l_id,
       window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_readings,
       count(*) FILTER (is_alarm) AS n_alarms,
       avg(temperature) FILTER (isfinite(temperature)) AS mean_temp,
       max(temperature) FILTER (isfinite(temperature)) AS max_temp
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(back) AS window_start
    FROM silver, unnest([0, 15, 30, 45]) AS slides(back)
    WHERE event_time IS NOT NULL
)
GROUP BY ALL

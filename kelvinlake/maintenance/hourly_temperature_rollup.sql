SELECT device_id,
       hour_start,
       count(*) AS n_readings,
       min(temperature) AS min_temp,
       max(temperature) AS max_temp,
       avg(temperature) AS mean_temp,
       first(temperature ORDER BY event_time, temperature DESC) AS first_temp,
       first(temperature ORDER BY event_time DESC, temperature DESC) AS last_temp
FROM usable
GROUP BY ALL

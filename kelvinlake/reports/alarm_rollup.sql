SELECT event_date,
       CASE grouping(city, l_id) WHEN 0 THEN 'site' WHEN 1 THEN 'city' ELSE 'fleet' END AS grain,
       city,
       l_id,
       count(*) AS n_readings,
       count(*) FILTER (temp_high_alert) AS n_high,
       count(*) FILTER (temp_low_alert) AS n_low,
       count(*) FILTER (is_alarm) AS n_alarms,
       count(DISTINCT device_id) FILTER (is_alarm) AS n_alarming_devices
FROM (SELECT *, timezone('UTC', event_time)::DATE AS event_date FROM silver)
WHERE event_date IS NOT NULL
GROUP BY event_date, ROLLUP (city, l_id)

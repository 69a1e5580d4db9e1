SELECT device_id,
       min(temperature) AS min_temp,
       max(temperature) AS max_temp,
       avg(temperature) AS mean_temp
FROM decoded
GROUP BY device_id

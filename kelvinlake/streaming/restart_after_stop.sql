SELECT device_id,
       count(temperature) AS bronze_rows,
       count(*) - count(temperature) AS error_rows,
       count(temperature) FILTER (device_id IN (SELECT device_id FROM fleet)) AS silver_rows
FROM decoded
GROUP BY device_id

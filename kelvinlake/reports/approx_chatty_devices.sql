SELECT device_id, count(*) AS estimated_readings, (sum(count(*)) OVER ())::BIGINT AS total_readings
FROM readings
WHERE device_id IS NOT NULL
GROUP BY device_id
QUALIFY estimated_readings * 100 >= total_readings

SELECT device_id, count(*) AS n_readings FROM readings GROUP BY device_id

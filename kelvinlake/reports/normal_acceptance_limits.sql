SELECT st_id,
       count(temperature) AS n_readings,
       CASE WHEN n_readings >= 2 THEN avg(temperature) ELSE 15 END AS temp_mu,
       CASE WHEN n_readings >= 2 THEN stddev_samp(temperature) ELSE 5 END AS temp_sigma,
       temp_mu - 2.3263478740408408 * temp_sigma AS low_limit,
       temp_mu + 2.3263478740408408 * temp_sigma AS high_limit
FROM sensor_types LEFT JOIN (
    SELECT s_st_id, temperature FROM readings JOIN devices USING (device_id) WHERE isfinite(temperature)
) ON s_st_id = st_id
GROUP BY st_id

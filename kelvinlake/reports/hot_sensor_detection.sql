SELECT *,
       median(mean_temp) OVER (PARTITION BY s_st_id) AS peer_median,
       mean_temp - peer_median > 10 AS is_hot
FROM (
    SELECT device_id, s_st_id, count(*) AS n_readings, avg(temperature) AS mean_temp
    FROM readings JOIN devices USING (device_id)
    WHERE isfinite(temperature) AND s_st_id IS NOT NULL
    GROUP BY ALL
)

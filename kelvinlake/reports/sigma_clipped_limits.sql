WITH RECURSIVE typed AS MATERIALIZED (
    SELECT s_st_id, temperature
    FROM readings JOIN devices USING (device_id)
    WHERE isfinite(temperature) AND s_st_id IS NOT NULL
),
passes AS (
    SELECT s_st_id, count(*) AS n_readings, 0 AS n_rounds, count(*) AS n_kept,
           avg(temperature) AS temp_mu, stddev_pop(temperature) AS temp_sigma,
           min(temperature) AS coldest, max(temperature) AS hottest
    FROM typed
    GROUP BY s_st_id
    UNION ALL
    SELECT s_st_id, n_readings, n_rounds + 1, count(*),
           avg(temperature), stddev_pop(temperature), min(temperature), max(temperature)
    FROM passes JOIN typed USING (s_st_id)
    WHERE n_rounds < 20 AND coldest < hottest AND temperature BETWEEN coldest AND hottest
      AND abs(temperature - temp_mu) <= 3 * temp_sigma
    GROUP BY s_st_id, n_readings, n_rounds, n_kept
    HAVING count(*) < n_kept
)
SELECT s_st_id, n_readings, n_rounds, n_kept, temp_mu, temp_sigma,
       temp_mu - 2.3263478740408408 * temp_sigma AS low_limit,
       temp_mu + 2.3263478740408408 * temp_sigma AS high_limit
FROM passes
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY s_st_id)

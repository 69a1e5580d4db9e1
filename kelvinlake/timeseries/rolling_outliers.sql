SELECT device_id, event_time, temperature,
       count(*) OVER baseline AS n_baseline,
       avg(temperature) OVER baseline AS baseline_mean,
       stddev_samp(temperature) OVER baseline AS baseline_sigma
FROM points
WINDOW baseline AS (
    PARTITION BY device_id ORDER BY epoch_us(event_time)
    RANGE BETWEEN 21600000000 PRECEDING AND 1 PRECEDING
)
QUALIFY n_baseline >= 10
    AND min(temperature) OVER baseline < max(temperature) OVER baseline
    AND abs(temperature - baseline_mean) > 4 * baseline_sigma

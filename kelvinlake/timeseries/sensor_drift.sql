WITH deviations AS (
    SELECT device_id, s_st_id, hour_start, temperature - median(temperature) OVER peers AS deviation
    FROM hourly JOIN devices USING (device_id)
    WHERE s_st_id IS NOT NULL
    WINDOW peers AS (PARTITION BY s_st_id, hour_start)
    QUALIFY count(*) OVER peers >= 3
)
SELECT device_id, s_st_id, count(*) AS n_hours,
       regr_slope(deviation, epoch(hour_start) / 3600) * 24 AS drift_per_day
FROM deviations
GROUP BY device_id, s_st_id
HAVING n_hours >= 24 AND abs(drift_per_day) > 0.5

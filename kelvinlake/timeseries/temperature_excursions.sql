WITH numbered AS (
    SELECT *,
           row_number() OVER series
               - row_number() OVER (PARTITION BY device_id, side ORDER BY event_time) AS run,
           CASE WHEN lead(side) OVER series = 'in range' THEN lead(event_time) OVER series
           END AS back_in_range
    FROM sides
    WINDOW series AS (PARTITION BY device_id ORDER BY event_time)
)
SELECT device_id,
       min(event_time) AS start_time,
       max(event_time) AS end_time,
       side,
       count(*) AS n_points,
       CASE side WHEN 'high' THEN max(temperature) ELSE min(temperature) END AS peak_temp,
       max(back_in_range) AS recovered_at
FROM numbered
WHERE side <> 'in range'
GROUP BY device_id, side, run

WITH seen AS (
    SELECT device_id, interval_beginning,
           max(event_time) OVER (
               ORDER BY epoch_us(enqueued_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest
    FROM bus_alarms
),
judged AS (
    SELECT *, interval_beginning + to_minutes(5 + delay_minutes) <= newest AS late
    FROM unnest([1, 5, 15, 30, 60, 240]) AS delays(delay_minutes) LEFT JOIN seen ON true
)
SELECT delay_minutes,
       count(device_id) AS n_alarms,
       count(*) FILTER (late) AS n_late,
       count(DISTINCT (device_id, interval_beginning)) FILTER (late) AS n_short_windows
FROM judged
GROUP BY delay_minutes

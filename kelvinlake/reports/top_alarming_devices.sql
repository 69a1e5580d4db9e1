SELECT event_date,
       row_number() OVER (
           PARTITION BY event_date ORDER BY n_windows DESC, n_alarms DESC, device_id
       )::INTEGER AS place,
       device_id, n_windows, n_alarms
FROM (
    SELECT timezone('UTC', event_time)::DATE AS event_date, device_id,
           count(DISTINCT interval_beginning) AS n_windows, count(*) AS n_alarms
    FROM alarms
    GROUP BY ALL
)
QUALIFY place <= 10

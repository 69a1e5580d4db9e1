SELECT device_id,
       interval_beginning,
       count(*) FILTER (NOT is_new) AS alarms_before,
       count(*) FILTER (is_new) AS alarms_added,
       count(*) AS no_of_alarms
FROM (
    SELECT device_id, interval_beginning, false AS is_new FROM alarms
    UNION ALL
    SELECT device_id, interval_beginning, true
    FROM bus_alarms ANTI JOIN readings USING (device_id, event_time)
)
GROUP BY ALL

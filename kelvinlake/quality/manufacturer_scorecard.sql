SELECT lower(trim(manufacturer, ' ')) AS maker,
       count(*) AS n_devices,
       count(sent) AS n_reporting,
       coalesce(sum(sent), 0)::BIGINT AS n_messages,
       coalesce(sum(faults), 0)::BIGINT AS n_faults,
       avg(faults / sent) AS mean_fault_rate
FROM sensors LEFT JOIN (
    SELECT device_id, count(*) AS sent, count(*) - count(temperature) AS faults
    FROM messages
    GROUP BY device_id
) USING (device_id)
GROUP BY maker

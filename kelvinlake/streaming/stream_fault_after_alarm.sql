SELECT fault.partition_id,
       fault.sequence_number,
       fault.device_id,
       fault.event_time AS fault_time,
       max(alarm.event_time) AS last_alarm_time
FROM decoded AS fault JOIN bus_alarms AS alarm USING (device_id)
WHERE fault.temperature IS NULL
  AND alarm.event_time BETWEEN fault.event_time - INTERVAL 10 MINUTES AND fault.event_time
GROUP BY ALL

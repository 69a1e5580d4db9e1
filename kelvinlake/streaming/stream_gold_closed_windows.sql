SELECT * FROM gold WHERE interval_end <= (SELECT max(event_time) - INTERVAL 30 MINUTES FROM alarms)

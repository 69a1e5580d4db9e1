SELECT device_id AS sensor_no, interval_beginning, interval_end, no_of_alarms FROM bus_gold

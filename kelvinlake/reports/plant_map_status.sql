SELECT l_id, site_name, latitude, longitude,
       (SELECT count(*) FROM devices WHERE l_id = site.l_id) AS n_devices,
       (SELECT count(*) FROM silver WHERE l_id = site.l_id) AS n_readings,
       (SELECT count(*) FROM silver WHERE l_id = site.l_id AND is_alarm) AS n_alarms
FROM locations AS site

-- The layers that the plain statements beside each job build on.
WITH payloads AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS object
    FROM (SELECT * EXCLUDE (body), decode(body) AS payload FROM bus_messages)
),
fields AS (
    SELECT * EXCLUDE (object),
           object IS NOT NULL AS is_object,
           json_type(object, '$.timestamp') AS time_type,
           json_extract_string(object, '$.timestamp') AS time_text,
           json_type(object, '$.deviceId') AS device_type,
           json_extract_string(object, '$.deviceId') AS device_text,
           json_type(object, '$.temperature') AS value_type,
           json_extract_string(object, '$.temperature') AS value_text
    FROM payloads
),
decoded AS (
    SELECT *,
           CASE WHEN time_type IN ('BIGINT', 'UBIGINT')
                THEN try(make_timestamptz(time_text::BIGINT * 1000000))
                WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?')
                THEN try_cast(time_text || 'Z' AS TIMESTAMPTZ)
                WHEN regexp_matches(time_text, '^\d{4}-\d\d-\d\d[ T]\d\d:\d\d')
                THEN try_cast(time_text AS TIMESTAMPTZ)
           END AS event_time,
           CASE WHEN device_type IN ('BIGINT', 'UBIGINT') THEN try_cast(device_text AS INTEGER)
           END AS device_id,
           CASE WHEN value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR value_text IN ('NaN', 'Infinity', '-Infinity')
                THEN try_cast(value_text AS DOUBLE)
           END AS temperature
    FROM fields
),
messages AS (SELECT DISTINCT * FROM decoded),
sensors AS (SELECT * FROM devices JOIN sensor_types ON s_st_id = st_id),
fleet AS (SELECT * FROM sensors JOIN locations USING (l_id)),
silver AS (
    SELECT *,
           temperature > max_accept_temp AS temp_high_alert,
           temperature < min_accept_temp AS temp_low_alert,
           temp_high_alert OR temp_low_alert AS is_alarm,
           time_bucket(INTERVAL 5 MINUTES, event_time) AS interval_beginning
    FROM readings JOIN fleet USING (device_id)
),
bus_silver AS (
    SELECT *,
           temperature > max_accept_temp OR temperature < min_accept_temp AS is_alarm,
           time_bucket(INTERVAL 5 MINUTES, event_time) AS interval_beginning
    FROM decoded JOIN fleet USING (device_id)
    WHERE temperature IS NOT NULL
),
alarms AS (SELECT * FROM silver WHERE is_alarm AND event_time IS NOT NULL),
bus_alarms AS (SELECT * FROM bus_silver WHERE is_alarm AND event_time IS NOT NULL),
gold AS (
    SELECT device_id, interval_beginning, interval_beginning + INTERVAL 5 MINUTES AS interval_end,
           count(*) AS no_of_alarms
    FROM alarms GROUP BY ALL
),
bus_gold AS (
    SELECT device_id, interval_beginning, interval_beginning + INTERVAL 5 MINUTES AS interval_end,
           count(*) AS no_of_alarms
    FROM bus_alarms GROUP BY ALL
),
usable AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start
    FROM readings
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(temperature)
),
points AS (SELECT device_id, event_time, max(temperature) AS temperature FROM usable GROUP BY ALL),
steps AS (
    SELECT *,
           lag(event_time) OVER series AS previous_time,
           lag(temperature) OVER series AS previous_temp,
           epoch_us(event_time) - epoch_us(lag(event_time) OVER series) AS pause_us
    FROM points
    WINDOW series AS (PARTITION BY device_id ORDER BY event_time)
),
sides AS (
    SELECT device_id, event_time, temperature,
           CASE WHEN temperature > max_accept_temp THEN 'high'
                WHEN temperature < min_accept_temp THEN 'low'
                ELSE 'in range'
           END AS side
    FROM points JOIN sensors USING (device_id)
),
hourly AS (SELECT device_id, hour_start, median(temperature) AS temperature FROM usable GROUP BY ALL)

SELECT field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type)
       END AS json_type,
       field.key IN ('timestamp', 'deviceId', 'temperature') AS is_declared,
       count(*) AS n_messages,
       count(*) FILTER (
           CASE field.key WHEN 'timestamp' THEN event_time IS NULL
                          WHEN 'deviceId' THEN device_id IS NULL
                          WHEN 'temperature' THEN temperature IS NULL
                          ELSE true
           END) AS n_lost,
       count(DISTINCT publisher) AS n_publishers,
       min(enqueued_time) AS first_enqueued,
       max(enqueued_time) AS last_enqueued
FROM messages, json_each(CASE WHEN is_object THEN payload END) AS field
GROUP BY ALL

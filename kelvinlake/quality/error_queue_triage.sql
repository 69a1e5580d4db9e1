SELECT publisher,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN NOT is_object THEN 'malformed'
            WHEN value_text IS NULL THEN 'missing'
            WHEN value_text = 'ERROR' THEN 'sensor_error'
            ELSE 'wrong_type'
       END AS reason,
       count(*) AS n_messages,
       min(enqueued_time) AS first_enqueued,
       max(enqueued_time) AS last_enqueued
FROM decoded
WHERE temperature IS NULL
GROUP BY ALL

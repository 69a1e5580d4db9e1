WITH arrived AS (
    SELECT time_bucket(INTERVAL 1 HOUR, enqueued_time) AS hour_start,
           count(*) AS n_messages,
           count(temperature) AS n_bronze
    FROM decoded
    GROUP BY ALL
),
enriched AS (
    SELECT time_bucket(INTERVAL 1 HOUR, enqueued_time) AS hour_start,
           count(*) AS silver_rows,
           count(*) FILTER (is_alarm) AS alarm_rows,
           count(event_time) FILTER (is_alarm) AS gold_rows
    FROM bus_silver
    GROUP BY ALL
)
SELECT hour_start,
       n_messages,
       n_messages - n_bronze AS n_errors,
       n_bronze,
       n_bronze - coalesce(silver_rows, 0) AS n_unmatched,
       coalesce(silver_rows, 0) AS n_silver,
       coalesce(alarm_rows, 0) AS n_alarms,
       coalesce(gold_rows, 0) AS n_gold
FROM arrived LEFT JOIN enriched USING (hour_start)

WITH held AS (
    SELECT device_id, side, epoch_us(event_time) AS since,
           epoch_us(lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time)) AS next_point,
           least(next_point, since + 3600000000) AS until,
           timezone('UTC', event_time)::DATE AS first_date
    FROM sides
    QUALIFY next_point IS NOT NULL
),
shares AS (
    SELECT device_id, side, first_date + later AS event_date,
           least(until, epoch_us(event_date + 1)) - greatest(since, epoch_us(event_date)) AS share
    FROM held, unnest([0, 1]) AS days(later)
)
SELECT device_id,
       event_date,
       coalesce(sum(share) FILTER (side = 'in range'), 0) / 1e6 AS seconds_in_range,
       coalesce(sum(share) FILTER (side = 'high'), 0) / 1e6 AS seconds_high,
       coalesce(sum(share) FILTER (side = 'low'), 0) / 1e6 AS seconds_low
FROM shares
WHERE share > 0
GROUP BY ALL

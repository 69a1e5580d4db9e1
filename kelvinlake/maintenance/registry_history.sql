WITH states AS (
    SELECT device_id, NULL::TIMESTAMPTZ AS valid_from, [s_st_id, l_id] AS placement FROM devices
    UNION ALL
    SELECT device_id, changed_at, CASE WHEN NOT is_removal THEN [s_st_id, l_id] END
    FROM device_changes
    QUALIFY row_number() OVER (PARTITION BY device_id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT * FROM states
    QUALIFY placement IS DISTINCT FROM
            lag(placement) OVER (PARTITION BY device_id ORDER BY valid_from NULLS FIRST)
)
SELECT device_id,
       valid_from,
       lead(valid_from) OVER (PARTITION BY device_id ORDER BY valid_from NULLS FIRST) AS valid_to,
       placement[1] AS s_st_id,
       placement[2] AS l_id
FROM turns
QUALIFY placement IS NOT NULL

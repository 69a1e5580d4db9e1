WITH deciding AS (
    SELECT * FROM device_changes
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT device_id, s_st_id, l_id, changed_at AS last_changed_at FROM deciding WHERE NOT is_removal
UNION ALL
SELECT device_id, s_st_id, l_id, NULL FROM devices ANTI JOIN deciding USING (device_id)

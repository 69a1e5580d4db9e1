WITH RECURSIVE alarming AS (SELECT DISTINCT device_id, l_id, interval_beginning FROM alarms),
links AS MATERIALIZED (
    SELECT one.device_id, l_id, other.device_id AS partner
    FROM alarming AS one JOIN alarming AS other USING (l_id, interval_beginning)
    WHERE one.device_id <> other.device_id
    GROUP BY ALL
    HAVING count(*) >= 3
),
reachable AS (
    SELECT device_id, l_id, partner FROM links
    UNION
    SELECT reachable.device_id, reachable.l_id, links.partner
    FROM reachable JOIN links ON reachable.partner = links.device_id
)
SELECT device_id, l_id, min(partner) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY ALL

-- Every device takes over the least session id known to any device beside it, until nothing changes.
WITH RECURSIVE
    uses AS (
        SELECT DISTINCT session_id, device_kind || ' ' || serial AS device FROM catalog_devices WHERE serial <> ''
    ),
    beside AS (SELECT DISTINCT a.device, b.device AS other FROM uses AS a JOIN uses AS b USING (session_id)),
    heard(device, least_id) AS (
        SELECT device, min(session_id) FROM uses GROUP BY device
        UNION
        SELECT other, least_id FROM heard JOIN beside USING (device)
    ),
    labelled AS (
        SELECT session_id, device, coalesce(least_id, session_id) AS group_id
        FROM (SELECT DISTINCT session_id FROM catalog_sessions)
        LEFT JOIN uses USING (session_id)
        LEFT JOIN (SELECT device, min(least_id) AS least_id FROM heard GROUP BY device) USING (device)
    )
SELECT DISTINCT session_id, group_id,
       count(DISTINCT session_id) OVER (PARTITION BY group_id) AS group_sessions,
       count(DISTINCT device) OVER (PARTITION BY group_id) AS group_devices
FROM labelled

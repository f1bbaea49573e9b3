WITH instants AS (
    SELECT table_name, session_id, timestamp_ns, bool_or(is_on) AS is_on,
           min(ouverture_mm) FILTER (is_on AND isfinite(ouverture_mm)) AS opening
    FROM (SELECT *, upper(trim(sw, ' ')) AS switch, switch = 'ON' AS is_on FROM gripper_samples)
    WHERE timestamp_ns IS NOT NULL AND switch IN ('ON', 'OFF')
    GROUP BY ALL
)
SELECT table_name, session_id,
       row_number() OVER (PARTITION BY table_name, session_id ORDER BY min(timestamp_ns)) AS grasp_no,
       min(timestamp_ns) AS start_ns, release_ns, count(*) AS instants, min(opening) AS min_opening_mm
FROM (
    SELECT *, min(timestamp_ns) FILTER (NOT is_on)
                  OVER (PARTITION BY table_name, session_id ORDER BY timestamp_ns DESC) AS release_ns
    FROM instants
)
WHERE is_on
GROUP BY table_name, session_id, release_ns

SELECT table_name, session_id, count(*) AS row_count, min(timestamp_ns) AS first_ns, max(timestamp_ns) AS last_ns
FROM (
    SELECT 'tracker_positions' AS table_name, session_id, timestamp_ns FROM tracker_positions
    UNION ALL
    SELECT table_name, session_id, timestamp_ns FROM gripper_samples
)
GROUP BY ALL

SELECT table_name, session_id, count(*) AS instants, count(*) FILTER (step_ms < 0) AS restarts,
       sum(step_ns) FILTER (step_ms >= 0) / 1e9 AS compared_s,
       sum(step_ms * 1000000 - step_ns) FILTER (step_ms >= 0) / 1e6 AS drift_ms
FROM (
    SELECT table_name, session_id, min(t_ms) - lag(min(t_ms)) OVER w AS step_ms,
           timestamp_ns - lag(timestamp_ns) OVER w AS step_ns
    FROM gripper_samples
    WHERE timestamp_ns IS NOT NULL AND t_ms IS NOT NULL
    GROUP BY table_name, session_id, timestamp_ns
    WINDOW w AS (PARTITION BY table_name, session_id ORDER BY timestamp_ns)
)
GROUP BY table_name, session_id

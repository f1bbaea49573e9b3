WITH steps AS (
    SELECT *, row_number() OVER (
               PARTITION BY session_id ORDER BY list_position(['inbox', 'bronze', 'silver', 'gold'], layer)
           ) AS step
    FROM sessions_full
    WHERE layer IN ('inbox', 'bronze', 'silver', 'gold')
), cells AS (
    SELECT session_id, layer, step, field, value
    FROM (SELECT step, COLUMNS(* EXCLUDE (step))::VARCHAR FROM steps)
    UNPIVOT INCLUDE NULLS (value FOR field IN (
        scenario, start_time, end_time, trigger_time, duration_seconds, failed, video_width, video_height,
        video_fps, cameras_count, trackers_count
    ))
)
SELECT a.session_id, a.layer AS from_layer, b.layer AS to_layer, a.field
FROM cells AS a
JOIN cells AS b ON a.session_id = b.session_id AND a.field = b.field AND b.step = a.step + 1
WHERE a.value IS DISTINCT FROM b.value

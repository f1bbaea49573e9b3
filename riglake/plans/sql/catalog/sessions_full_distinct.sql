SELECT session_id, scenario, start_time, end_time, trigger_time, duration_seconds, failed, video_width, video_height,
       TRY_CAST(round(video_fps) AS INTEGER) AS video_fps, layer, synced_at,
       (SELECT count(DISTINCT camera_key) FROM catalog_cameras AS c WHERE c.session_id = s.session_id)
           AS camera_count,
       (SELECT count(DISTINCT tracker_key) FROM catalog_trackers AS t WHERE t.session_id = s.session_id)
           AS tracker_count
FROM catalog_sessions AS s
QUALIFY row_number() OVER (
    PARTITION BY session_id ORDER BY list_position(['gold', 'silver', 'bronze', 'inbox'], layer) NULLS LAST, layer
) = 1

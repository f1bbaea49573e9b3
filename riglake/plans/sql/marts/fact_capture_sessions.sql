SELECT feed.*, staff.* EXCLUDE (username) RENAME (status AS operator_status),
       start_time, end_time, trigger_time, synced_at, duration_seconds AS hdd_duration_seconds, layer, source_path,
       video_width, video_height, video_fps, metadata_json, cameras_count, trackers_count,
       (epoch_us(synced_at) - epoch_us(end_time)) / 6e7 AS capture_to_sync_latency_min
FROM session_feed_dedup AS feed
LEFT JOIN sessions_full USING (session_id)
LEFT JOIN dim_operators AS staff ON upper(staff.username) = upper(feed.operator)

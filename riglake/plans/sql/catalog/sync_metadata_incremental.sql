SELECT s.* EXCLUDE (mtime), coalesce(cameras, 0) AS cameras_count, coalesce(trackers, 0) AS trackers_count
FROM scanned_sessions AS s
LEFT JOIN (
    SELECT layer, session_id,
           count(DISTINCT device_key) FILTER (device_kind = 'camera') AS cameras,
           count(DISTINCT device_key) FILTER (device_kind = 'tracker') AS trackers
    FROM loaded_devices
    GROUP BY ALL
) USING (layer, session_id)
JOIN changed_files AS c ON c.scanned_at = s.synced_at AND c.file_path = s.source_path AND c.loaded
QUALIFY row_number() OVER (
    PARTITION BY s.layer, s.session_id ORDER BY synced_at DESC, s.mtime DESC, source_path DESC
) = 1

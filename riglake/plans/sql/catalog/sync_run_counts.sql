SELECT files.*, coalesce(cameras, 0) AS cameras_written, coalesce(trackers, 0) AS trackers_written
FROM (
    SELECT scanned_at, c.layer,
           count(*) FILTER (decision = 'new') AS new_files,
           count(*) FILTER (decision = 'changed') AS modified_files,
           count(*) FILTER (decision = 'skipped') AS skipped_files,
           count(*) FILTER (decision <> 'skipped' AND NOT loaded) AS failed_files,
           count(DISTINCT session_id) FILTER (loaded) AS sessions_written
    FROM changed_files AS c
    JOIN scanned_documents USING (scanned_at, file_path)
    GROUP BY ALL
) AS files
LEFT JOIN (
    SELECT scanned_at, layer,
           count(DISTINCT (session_id, device_key)) FILTER (device_kind = 'camera') AS cameras,
           count(DISTINCT (session_id, device_key)) FILTER (device_kind = 'tracker') AS trackers
    FROM loaded_devices
    GROUP BY ALL
) USING (scanned_at, layer)

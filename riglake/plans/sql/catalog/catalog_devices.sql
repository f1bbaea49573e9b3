SELECT * EXCLUDE (scanned_at), scanned_at AS synced_at
FROM scanned_devices
QUALIFY row_number() OVER (
    PARTITION BY layer, session_id, device_kind, device_key ORDER BY mtime DESC, file_path DESC, scanned_at
) = 1

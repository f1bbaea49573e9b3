SELECT * EXCLUDE (mtime)
FROM scanned_sessions
QUALIFY row_number() OVER (PARTITION BY layer, session_id ORDER BY mtime DESC, source_path DESC, synced_at) = 1

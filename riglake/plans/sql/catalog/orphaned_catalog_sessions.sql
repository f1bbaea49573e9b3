WITH latest AS (
    SELECT * FROM scanned_documents QUALIFY scanned_at = max(scanned_at) OVER (PARTITION BY layer)
)
SELECT seen.layer, seen.session_id, seen.file_path AS last_path, seen.scanned_at AS last_seen_at,
       coalesce((SELECT if(status = 'ok', 'reassigned', 'broken') FROM latest WHERE file_path = seen.file_path),
                'vanished') AS fate
FROM scanned_documents AS seen
WHERE seen.status = 'ok'
  AND NOT EXISTS (SELECT 1 FROM latest WHERE layer = seen.layer AND session_id = seen.session_id)
QUALIFY row_number() OVER (PARTITION BY layer, session_id ORDER BY scanned_at DESC, mtime DESC, file_path DESC) = 1

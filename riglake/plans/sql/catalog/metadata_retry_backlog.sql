SELECT file_path, arg_max(f.layer, scanned_at) AS layer, arg_max(status, scanned_at) AS reason,
       min(scanned_at) AS failing_since, max(scanned_at) AS last_tried_at, count(*) AS attempts,
       bool_or(ledger_mtime IS NOT NULL) AS was_loaded
FROM changed_files AS f
JOIN scanned_documents USING (scanned_at, file_path)
WHERE NOT EXISTS (
    SELECT 1
    FROM changed_files AS later
    WHERE later.file_path = f.file_path AND later.scanned_at >= f.scanned_at
      AND (later.loaded OR later.decision = 'skipped')
)
GROUP BY file_path
HAVING bool_or(scanned_at = (SELECT max(scanned_at) FROM layer_files WHERE layer = f.layer))

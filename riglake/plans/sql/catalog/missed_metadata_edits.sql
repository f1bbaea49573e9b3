WITH files AS (
    SELECT c.*, status, metadata_json FROM changed_files AS c JOIN read_metadata_files USING (scanned_at, file_path)
)
SELECT f.scanned_at, f.file_path, f.layer, f.mtime, f.ledger_mtime, f.status, loads.scanned_at AS loaded_at
FROM files AS f
ASOF JOIN (SELECT * FROM files WHERE loaded) AS loads
    ON loads.file_path = f.file_path AND loads.scanned_at <= f.scanned_at
WHERE f.decision = 'skipped' AND f.metadata_json IS DISTINCT FROM loads.metadata_json

-- Walks through each path's scans one at a time, carrying its ledger entry along.
WITH RECURSIVE
    history AS (
        SELECT scanned_at, file_path, layer, mtime, status = 'ok' AS valid,
               row_number() OVER (PARTITION BY file_path ORDER BY scanned_at) AS step
        FROM scanned_documents
    ),
    walk AS (
        SELECT *, NULL::DOUBLE AS ledger_mtime FROM history WHERE step = 1
        UNION ALL
        SELECT h.*, if(w.valid AND coalesce(abs(w.mtime - w.ledger_mtime) > 1, true), w.mtime, w.ledger_mtime)
        FROM walk AS w
        JOIN history AS h ON h.file_path = w.file_path AND h.step = w.step + 1
    )
SELECT scanned_at, file_path, layer, mtime, ledger_mtime,
       CASE WHEN ledger_mtime IS NULL THEN 'new' WHEN abs(mtime - ledger_mtime) > 1 THEN 'changed'
            ELSE 'skipped' END AS decision,
       valid AND decision <> 'skipped' AS loaded
FROM walk

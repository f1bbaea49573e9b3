WITH pending AS (
    SELECT *, scanned_at = min(scanned_at) OVER () AS is_first,
           row_number() OVER (PARTITION BY scanned_at ORDER BY mtime, file_path)
               <= greatest(200, ceil(count(*) OVER (PARTITION BY scanned_at) / 3)) AS in_first_portion
    FROM changed_files
    WHERE decision <> 'skipped'
), portions AS (
    SELECT *, if(is_first AND attempt = 1, 1, ceil(
        row_number() OVER (PARTITION BY scanned_at, attempt ORDER BY mtime, file_path)
        / greatest(200, ceil(count(*) OVER (PARTITION BY scanned_at, attempt) / 3))
    ))::INTEGER AS commit_no
    FROM (
        SELECT *, 1 AS attempt FROM pending WHERE in_first_portion OR NOT is_first
        UNION ALL
        SELECT *, 2 FROM pending WHERE is_first AND NOT (in_first_portion AND loaded)
    )
), numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY scanned_at, attempt, commit_no) AS step FROM portions
), written AS (
    SELECT kind, min(step) AS first_step
    FROM (
        SELECT step, 'ledger' AS kind, [file_path] AS row_key FROM numbered WHERE loaded
        UNION ALL
        SELECT step, 'session', [d.layer, session_id]
        FROM numbered JOIN scanned_documents AS d USING (scanned_at, file_path) WHERE loaded
        UNION ALL
        SELECT step, device_kind, [d.layer, session_id, device_key]
        FROM numbered JOIN loaded_devices AS d USING (scanned_at, file_path)
    )
    GROUP BY kind, row_key
)
SELECT * EXCLUDE (step),
       (SELECT count(*) FROM written WHERE kind = 'session' AND first_step <= step) AS session_rows,
       (SELECT count(*) FROM written WHERE kind = 'camera' AND first_step <= step) AS camera_rows,
       (SELECT count(*) FROM written WHERE kind = 'tracker' AND first_step <= step) AS tracker_rows,
       (SELECT count(*) FROM written WHERE kind = 'ledger' AND first_step <= step) AS ledger_rows
FROM (
    SELECT step, scanned_at, attempt, commit_no, count(*) AS files_read, count(*) FILTER (loaded) AS files_loaded
    FROM numbered
    GROUP BY ALL
)

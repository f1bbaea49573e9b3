-- Every camera and tracker entry of every usable file.
SELECT scanned_at, file_path, layer, mtime, session_id, device_kind, device_key,
       labels[1] AS name, labels[2] AS position, labels[3] AS serial, labels[4] AS model
FROM (
    SELECT d.* EXCLUDE (devices), entry.key AS device_key,
           [CASE WHEN json_type(v) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN v ->> '$' END
            FOR v IN json_extract(entry.value, ['$.name', '$.position', '$.serial', '$.model'])] AS labels
    FROM (
        SELECT scanned_at, file_path, layer, mtime, session_id,
               unnest(['camera', 'tracker']) AS device_kind,
               unnest(json_extract(doc, ['$.cameras', '$.trackers'])) AS devices
        FROM scanned_documents
    ) AS d, json_each(devices) AS entry
    WHERE json_type(devices) = 'OBJECT' AND entry.type = 'OBJECT'
)

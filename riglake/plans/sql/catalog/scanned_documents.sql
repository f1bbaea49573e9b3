-- Every metadata file with its status, its document, and its text cut into strings, non-finite numbers and the rest.
SELECT * EXCLUDE (parsed),
       CASE WHEN status = 'ok' THEN parsed END AS doc,
       CASE WHEN status = 'ok'
            THEN regexp_extract_all(file_text, '(?s)"(?:[^"\\]|\\.)*"|NaN|-?Infinity|[^"NI-]+|.') END AS tokens,
       CASE WHEN status <> 'ok' THEN NULL
            WHEN json_type(parsed, '$.session_id') = 'VARCHAR' AND (parsed ->> '$.session_id') <> ''
            THEN parsed ->> '$.session_id'
            ELSE string_split(file_path, '/')[-2] END AS session_id
FROM (
    SELECT scanned_at, file_path, layer, coalesce(mtime, 0) AS mtime, file_text,
           CASE WHEN json_valid(file_text) THEN file_text::JSON END AS parsed,
           CASE WHEN file_text IS NULL THEN 'unreadable' WHEN parsed IS NULL THEN 'invalid_json'
                WHEN json_type(parsed) <> 'OBJECT' THEN 'not_object' ELSE 'ok' END AS status
    FROM layer_files
    WHERE string_split(file_path, '/')[-1] = 'metadata.json' AND len(string_split(file_path, '/')) <= 11
)

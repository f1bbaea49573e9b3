-- Every session folder with the status of its metadata file and, if that is ok, its text as standard JSON.
SELECT folders.session_dir,
       CASE WHEN file_name IS NULL THEN 'missing' WHEN file_text IS NULL THEN 'unreadable'
            WHEN NOT json_valid(file_text) THEN 'invalid_json'
            WHEN json_type(file_text) <> 'OBJECT' THEN 'not_object' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN array_to_string([
           if(t IN ('NaN', 'Infinity', '-Infinity'), 'null', t)
           FOR t IN regexp_extract_all(file_text, '(?s)"(?:[^"\\]|\\.)*"|NaN|-?Infinity|[^"NI-]+|.')
       ], '') END AS metadata_json
FROM raw_session_folders AS folders
LEFT JOIN raw_session_files AS files ON files.session_dir = folders.session_dir AND file_name = 'metadata.json'
WHERE browsable

SELECT scanned_at, file_path, layer, mtime, status, session_id,
       array_to_string([if(t IN ('NaN', 'Infinity', '-Infinity'), 'null', t) FOR t IN tokens], '') AS metadata_json,
       len([t FOR t IN tokens IF t IN ('NaN', 'Infinity', '-Infinity')])::INTEGER AS replaced_numbers
FROM scanned_documents

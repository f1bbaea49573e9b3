SELECT session_dir, status = 'ok' AS has_metadata, metadata_json,
       if(status IN ('ok', 'not_object'), NULL, status) AS metadata_error,
       if(json_type(metadata_json, '$.session_id') = 'VARCHAR' AND (metadata_json ->> '$.session_id') <> '',
          metadata_json ->> '$.session_id', session_dir) AS sort_key,
       row_number() OVER (ORDER BY sort_key DESC, session_dir) AS list_position
FROM uploaded_documents

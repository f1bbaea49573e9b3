SELECT session_dir, entry.key AS meta_key, entry.value, entry.type
FROM uploaded_documents, json_each(metadata_json) AS entry

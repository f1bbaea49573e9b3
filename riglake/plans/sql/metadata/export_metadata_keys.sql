SELECT session_dir, session_dir || '_metadata_selected.json' AS export_name,
       array_to_string(list_sort(kept), ',') AS kept_keys,
       '{' || array_to_string([to_json(k) || ':' || (metadata_json -> k) FOR k IN kept], ',') || '}' AS selected_json
FROM (
    SELECT *, [k FOR k IN json_keys(metadata_json)
               IF k IN ('failed', 'notes', 'scenario', 'start_time', 'video_config')] AS kept
    FROM uploaded_documents
    WHERE status = 'ok'
)

SELECT requested_id, session_dir, coalesce(status, 'missing') AS status,
       list_unique(json_keys(metadata_json))::INTEGER AS key_count, metadata_json
FROM (
    SELECT *, 'session_' || regexp_replace(requested_id, '^session_', '') AS session_dir
    FROM (VALUES ('20250414_060000'), ('session_20250414_060000'), ('19990101_000000')) AS requests(requested_id)
)
LEFT JOIN uploaded_documents USING (session_dir)

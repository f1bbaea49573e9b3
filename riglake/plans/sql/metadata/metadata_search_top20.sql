SELECT (row_number() OVER (ORDER BY list_position))::INTEGER AS match_no, session_dir, sort_key
FROM metadata_listing
WHERE contains(lower(session_dir || ' ' || coalesce(json(metadata_json)::VARCHAR, '{}')), 'câble')
QUALIFY match_no <= 20

SELECT search_no, session_dir
FROM metadata_listing
JOIN (VALUES (1, 'câble'), (2, '"failed":true'), (3, '_bis'), (4, 'invalid'), (5, '')) AS searches(search_no, term)
    ON contains(lower(session_dir || ' ' || coalesce(json(metadata_json)::VARCHAR, metadata_error, '')), term)

SELECT search_no, session_dir, meta_key
FROM uploaded_entries
JOIN (VALUES (1, 'câble'), (2, 'time ""'), (3, 'head')) AS searches(search_no, term)
    ON contains(lower(meta_key || ' ' || if(type = 'NULL', '""', value::VARCHAR)), term)

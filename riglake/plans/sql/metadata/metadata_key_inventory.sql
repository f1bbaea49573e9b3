SELECT meta_key, count(DISTINCT session_dir) AS sessions, row_number() OVER (ORDER BY meta_key) AS key_position
FROM uploaded_entries
GROUP BY meta_key

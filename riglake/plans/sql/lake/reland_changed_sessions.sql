SELECT table_name, session_id,
       CASE WHEN u.row_count IS NULL THEN 'kept' WHEN s.row_count IS NULL THEN 'added' ELSE 'replaced' END AS action,
       coalesce(s.row_count, 0) AS rows_before,
       coalesce(u.row_count, s.row_count) AS rows_after,
       CASE WHEN u.row_count IS NULL THEN s.last_ns ELSE u.last_ns END AS last_ns
FROM stored_sessions AS s
FULL JOIN uploaded_sessions AS u USING (table_name, session_id)

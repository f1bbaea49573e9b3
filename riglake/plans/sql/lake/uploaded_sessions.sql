SELECT table_name, session_id, count(*) AS row_count, min(integers[3]) AS first_ns, max(integers[3]) AS last_ns
FROM uploaded_fields
GROUP BY ALL

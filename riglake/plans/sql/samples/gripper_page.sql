SELECT table_name, request, numbered.* EXCLUDE (table_name, session_id, timestamp_ns)
FROM (
    SELECT row_number() OVER (PARTITION BY table_name ORDER BY t_ms, timestamp_ns, g) AS row_no, *
    FROM gripper_samples AS g
    WHERE session_id = 'session_20250414_060000'
) AS numbered
JOIN (VALUES ('a', 1, 100), ('b', 31, 31), ('c', 2001, 2100)) AS pages(request, first_row, last_row)
    ON row_no BETWEEN first_row AND last_row

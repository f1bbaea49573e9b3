SELECT table_name,
       try_strptime(regexp_extract(session_id, '^session_(\d{8})_\d{6}$', 1), '%Y%m%d')::DATE AS capture_date,
       count(*) AS sessions, sum(row_count)::BIGINT AS row_count, min(first_ns) AS first_ns, max(last_ns) AS last_ns
FROM stored_sessions
GROUP BY ALL

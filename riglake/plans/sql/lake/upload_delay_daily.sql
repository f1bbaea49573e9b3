SELECT started_at::DATE AS capture_date, count(*) AS sessions, count(*) FILTER (delay_min > 1440) AS late_sessions,
       avg(delay_min) AS mean_delay_min, max(delay_min) AS max_delay_min
FROM (
    SELECT try_strptime(session_dir, 'session_%Y%m%d_%H%M%S') AS started_at,
           (epoch_us(max(uploaded_at)) - epoch_us(started_at)) / 6e7 AS delay_min
    FROM raw_session_files
    WHERE regexp_full_match(session_dir, 'session_\d{8}_\d{6}')
    GROUP BY session_dir
)
WHERE started_at IS NOT NULL
GROUP BY capture_date

SELECT session_dir,
       regexp_full_match(session_dir, 'session_\d{8}_\d{6}') AS landable,
       starts_with(session_dir, 'session_') AS browsable,
       bool_or(file_name = 'tracker_positions.csv') AS has_tracker,
       bool_or(file_name = 'pince1_data.csv') AS has_pince1,
       bool_or(file_name = 'pince2_data.csv') AS has_pince2,
       bool_or(file_name = 'metadata.json') AS has_metadata,
       count(*) AS file_count
FROM raw_session_files
GROUP BY session_dir

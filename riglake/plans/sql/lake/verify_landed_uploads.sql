-- A file whose session the lake lacked has been landed as it is, so all its rows match.
WITH counted AS (
    SELECT 'tracker_positions' AS table_name, * EXCLUDE (is_upload),
           count(*) FILTER (is_upload) AS uploaded, count(*) FILTER (NOT is_upload) AS stored
    FROM (SELECT true AS is_upload, * FROM uploaded_tracker_rows UNION ALL SELECT false, * FROM tracker_positions)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT * EXCLUDE (is_upload), count(*) FILTER (is_upload) AS uploaded, count(*) FILTER (NOT is_upload) AS stored
    FROM (SELECT true AS is_upload, * FROM uploaded_gripper_rows UNION ALL SELECT false, * FROM gripper_samples)
    GROUP BY ALL
), totals AS (
    SELECT table_name, session_id, if(sum(stored) = 0, sum(uploaded), sum(least(uploaded, stored))) AS matched,
           sum(uploaded) - matched AS surplus, greatest(sum(stored) - matched, 0) AS lacking
    FROM counted
    GROUP BY table_name, session_id
)
SELECT session_dir AS session_id, replace(file_name, '.csv', '') AS table_name,
       coalesce(matched, 0)::BIGINT AS matched_rows, coalesce(surplus, 0)::BIGINT AS upload_only,
       coalesce(lacking, 0)::BIGINT AS lake_only,
       CASE WHEN file_text IS NULL THEN 'unreadable' WHEN upload_only + lake_only = 0 THEN 'identical'
            ELSE 'different' END AS verdict
FROM raw_session_files
LEFT JOIN totals AS t ON t.session_id = session_dir AND t.table_name || '.csv' = file_name
WHERE regexp_full_match(session_dir, 'session_\d{8}_\d{6}')
  AND file_name IN ('tracker_positions.csv', 'pince1_data.csv', 'pince2_data.csv')

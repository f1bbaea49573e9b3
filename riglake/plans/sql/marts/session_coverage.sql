SELECT session_id,
       session_id IN (SELECT session_id FROM stage_kafka_sessions) AS in_kafka,
       session_id IN (SELECT session_id FROM stage_session_stats) AS in_stats,
       session_id IN (SELECT session_dir FROM raw_session_folders WHERE browsable) AS has_raw_folder,
       (SELECT count(*) FROM catalog_sessions AS t WHERE t.session_id = known.session_id) AS layers,
       (SELECT count(*) FROM tracker_positions AS t WHERE t.session_id = known.session_id) AS tracker_rows,
       (SELECT count(*) FROM pince1_data AS t WHERE t.session_id = known.session_id) AS pince1_rows,
       (SELECT count(*) FROM pince2_data AS t WHERE t.session_id = known.session_id) AS pince2_rows
FROM (
    SELECT session_id FROM session_documents
    UNION SELECT session_id FROM catalog_sessions
    UNION SELECT session_id FROM stored_sessions
    UNION SELECT session_dir FROM raw_session_folders WHERE browsable
) AS known

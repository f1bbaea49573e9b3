-- Every usable session document in the shape that both feeds share.
SELECT session_id, station_id, operator_code AS operator, scenario, session_date, hour,
       'shift_' || CASE WHEN hour >= 6 AND hour < 22 THEN 1 + (hour - 6) // 8 ELSE 3 END AS shift,
       duration_s, duration_s / 3600 AS raw_hours, failed,
       if(is_stats, upload_success, NULL) AS upload_success,
       if(is_stats, ['failed', 'success'][1 + upload_success::INTEGER], upload_status) AS upload_status,
       size_gb,
       if(is_stats, strftime(session_date, '%Y-%m'), month) AS month,
       if(is_stats, ingested_at, NULL) AS ingested_at,
       source, loaded_at, mongo_id
FROM (SELECT *, source = 'session_stats' AS is_stats FROM session_documents)

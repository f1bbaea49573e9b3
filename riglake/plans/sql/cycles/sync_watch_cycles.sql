WITH copies AS (
    SELECT DISTINCT cycle_at, session_id, c.layer
    FROM changed_files AS c
    JOIN scanned_documents USING (scanned_at, file_path)
    JOIN sync_cycles ON loaded AND scanned_at <= cycle_at
), facts AS (
    SELECT * FROM fact_by_cycle LEFT JOIN copies USING (cycle_at, session_id)
), dataset_rows AS (
    SELECT cycle_at, unnest(['catalog_sessions', 'sessions_full']) AS dataset FROM copies
    UNION ALL
    SELECT cycle_at, 'catalog_' || device_kind || 's'
    FROM sync_cycles JOIN loaded_devices ON scanned_at <= cycle_at
    GROUP BY cycle_at, device_kind, layer, session_id, device_key
    UNION ALL
    SELECT cycle_at, 'stage_' || source
    FROM sync_cycles JOIN session_documents ON loaded_at <= cycle_at
    GROUP BY cycle_at, source, session_id
    UNION ALL
    SELECT cycle_at, unnest(['stage_operators', 'dim_operators'])
    FROM sync_cycles JOIN feed_documents ON source = 'operators' AND doc IS NOT NULL AND extracted_at <= cycle_at
    GROUP BY cycle_at, doc_id
    UNION ALL
    SELECT cycle_at, 'fact_capture_sessions' FROM facts
    UNION ALL
    SELECT cycle_at, 'operator_activity_daily' FROM facts
    GROUP BY cycle_at, session_date, operator, full_name, site_id, rig_id, hourly_cost
    UNION ALL
    SELECT cycle_at, 'rig_activity_daily' FROM facts GROUP BY cycle_at, session_date, station_id
)
SELECT cycle_at, dataset, count(dataset_rows.dataset) AS row_count
FROM (
    SELECT cycle_at, unnest([
        'catalog_sessions', 'catalog_cameras', 'catalog_trackers', 'stage_kafka_sessions', 'stage_session_stats',
        'stage_operators', 'sessions_full', 'dim_operators', 'fact_capture_sessions', 'operator_activity_daily',
        'rig_activity_daily'
    ]) AS dataset
    FROM sync_cycles
)
LEFT JOIN dataset_rows USING (cycle_at, dataset)
GROUP BY ALL

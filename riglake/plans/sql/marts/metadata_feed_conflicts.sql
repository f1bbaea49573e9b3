SELECT *
FROM (
    SELECT session_id, layer, unnest(['scenario', 'failed', 'session_date']) AS field,
           unnest([f.scenario, f.failed::VARCHAR, f.session_date::VARCHAR]) AS feed_value,
           unnest([m.scenario, m.failed::VARCHAR, (m.start_time AT TIME ZONE 'UTC')::DATE::VARCHAR]) AS metadata_value
    FROM session_feed_dedup AS f
    JOIN sessions_full_distinct AS m USING (session_id)
)
WHERE feed_value <> metadata_value

SELECT session_id, sampled_s, metadata_s, duration_s AS feed_s,
       CASE WHEN sampled_s IS NULL OR coalesce(metadata_s, feed_s) IS NULL THEN 'unknown'
            WHEN abs(metadata_s - sampled_s) > 1 OR abs(feed_s - sampled_s) > 1 THEN 'mismatch'
            ELSE 'ok' END AS verdict
FROM (SELECT session_id, (max(timestamp_ns) - min(timestamp_ns)) / 1e9 AS sampled_s FROM tracker_positions GROUP BY 1)
LEFT JOIN (
    SELECT session_id,
           arg_max(duration_seconds, list_position(['inbox', 'bronze', 'silver', 'gold'], layer)) AS metadata_s
    FROM catalog_sessions
    WHERE isfinite(duration_seconds)
    GROUP BY session_id
) USING (session_id)
LEFT JOIN session_feed_dedup USING (session_id)

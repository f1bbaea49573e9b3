SELECT pattern_no, layer, session_id, source_path
FROM (
    SELECT *, unnest([1, 2, 3]) AS pattern_no, unnest([
        (metadata_json -> '$.failed')::VARCHAR = 'false'
            AND TRY_CAST((metadata_json -> '$.video_config.fps')::VARCHAR AS DOUBLE) = 30,
        json_type(metadata_json, '$.tags') = 'ARRAY' AND list_contains(metadata_json ->> '$.tags[*]', 'câble'),
        (metadata_json -> '$.review.passed')::VARCHAR = 'true'
    ]) AS is_contained
    FROM catalog_sessions
)
WHERE is_contained

-- The session row that each usable file gives.
SELECT layer, session_id, file_path AS source_path,
       CASE WHEN json_type(doc, '$.scenario') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN doc ->> '$.scenario' END
           AS scenario,
       times[1] AS start_time, times[2] AS end_time, times[3] AS trigger_time,
       numbers[1] AS duration_seconds,
       coalesce((doc -> '$.failed')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}'), false)
           AS failed,
       CASE WHEN numbers[2] = floor(numbers[2]) THEN TRY_CAST(numbers[2] AS INTEGER) END AS video_width,
       CASE WHEN numbers[3] = floor(numbers[3]) THEN TRY_CAST(numbers[3] AS INTEGER) END AS video_height,
       numbers[4] AS video_fps, scanned_at AS synced_at, metadata_json, mtime
FROM (
    SELECT d.*, f.metadata_json,
           [CASE WHEN regexp_matches(t, '^\d{4}-\d\d-\d\d[T ].*(Z|[+-][\d:]+)$') THEN TRY_CAST(t AS TIMESTAMPTZ)
                 WHEN regexp_matches(t, '^\d{4}-\d\d-\d\d') THEN TRY_CAST(t AS TIMESTAMP) AT TIME ZONE 'UTC' END
            FOR t IN json_extract_string(doc, ['$.start_time', '$.end_time', '$.trigger_time'])] AS times,
           [CASE WHEN json_type(n) <> 'VARCHAR' OR regexp_full_match(n ->> '$', '[\s\d.eE+-]+')
                 THEN TRY_CAST(n ->> '$' AS DOUBLE) END
            FOR n IN json_extract(
                doc, ['$.duration_seconds', '$.video_config.width', '$.video_config.height', '$.video_config.fps']
            )] AS numbers
    FROM scanned_documents AS d
    JOIN read_metadata_files AS f USING (scanned_at, file_path)
    WHERE d.status = 'ok'
)

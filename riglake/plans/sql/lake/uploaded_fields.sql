-- The fields of every data line of the landable CSV files, each read as text, as a double and as an integer.
SELECT replace(file_name, '.csv', '') AS table_name,
       session_dir AS session_id,
       [CASE WHEN f NOT IN ('', '\N') THEN f END FOR f IN fields] AS texts,
       [CASE WHEN regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(f AS DOUBLE) END
        FOR f IN fields] AS doubles,
       [CASE WHEN regexp_full_match(f, '[+-]?\d+') THEN TRY_CAST(f AS BIGINT) END FOR f IN fields] AS integers
FROM (
    SELECT session_dir, file_name, string_split(line, ',') AS fields
    FROM raw_session_files, unnest(regexp_split_to_array(file_text, '\r?\n')[2:]) AS lines(line)
    WHERE regexp_full_match(session_dir, 'session_\d{8}_\d{6}')
      AND file_name IN ('tracker_positions.csv', 'pince1_data.csv', 'pince2_data.csv')
      AND line <> ''
)

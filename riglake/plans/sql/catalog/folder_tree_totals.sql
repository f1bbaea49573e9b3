SELECT scanned_at, array_to_string(parts[:cut], '/') AS folder, (cut - 2)::INTEGER AS depth,
       count(*) FILTER (cut = len(parts) - 1) AS direct_files, count(*) AS total_files,
       count(*) FILTER (parts[-1] = 'metadata.json') AS metadata_files, max(coalesce(mtime, 0)) AS newest_mtime
FROM (
    SELECT scanned_at, mtime, string_split(file_path, '/') AS parts, unnest(range(1, len(parts))) AS cut
    FROM layer_files
)
WHERE folder <> ''
GROUP BY ALL

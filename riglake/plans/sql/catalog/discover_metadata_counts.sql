SELECT scanned_at, layer, count(*) AS files_listed,
       count(*) FILTER (named AND shallow) AS metadata_files,
       count(*) FILTER (named AND NOT shallow) AS too_deep,
       max(coalesce(mtime, 0)) FILTER (named AND shallow) AS newest_mtime
FROM (
    SELECT *, string_split(file_path, '/') AS parts, parts[-1] = 'metadata.json' AS named, len(parts) <= 11 AS shallow
    FROM layer_files
)
GROUP BY scanned_at, layer

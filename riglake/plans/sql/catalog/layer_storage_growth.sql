WITH held AS (
    SELECT DISTINCT scanned_at, layer, coalesce(session_id, string_split(file_path, '/')[-2]) AS session_id
    FROM scanned_documents
), pairings AS (
    SELECT *
    FROM (SELECT scanned_at, lag(scanned_at) OVER (ORDER BY scanned_at) AS last_scan FROM layer_files GROUP BY 1),
         (SELECT DISTINCT layer FROM layer_files)
), states AS (
    SELECT p.scanned_at, p.layer, session_id, coalesce(bool_or(h.scanned_at = p.scanned_at), false) AS is_held,
           coalesce(bool_or(h.scanned_at = last_scan), false) AS was_held
    FROM pairings AS p
    LEFT JOIN held AS h ON h.layer = p.layer AND h.scanned_at IN (p.scanned_at, last_scan)
    GROUP BY ALL
)
SELECT scanned_at, layer, count(*) FILTER (is_held) AS sessions,
       count(*) FILTER (is_held AND size_gb IS NULL) AS unsized_sessions,
       coalesce(sum(size_gb) FILTER (is_held), 0) AS held_gb,
       coalesce(sum(size_gb) FILTER (is_held AND NOT was_held), 0) AS arrived_gb,
       coalesce(sum(size_gb) FILTER (was_held AND NOT is_held), 0) AS left_gb
FROM states
LEFT JOIN (SELECT session_id, size_gb FROM session_feed_dedup WHERE isfinite(size_gb) AND size_gb >= 0)
    USING (session_id)
GROUP BY ALL

WITH arrivals AS (
    SELECT session_id, layer, list_position(['inbox', 'bronze', 'silver', 'gold'], layer) AS step, min(mtime) AS mtime
    FROM scanned_documents
    WHERE status = 'ok' AND mtime > 0 AND step IS NOT NULL
    GROUP BY ALL
)
SELECT earlier.layer AS from_layer, later.layer AS to_layer, count(*) AS sessions,
       count(*) FILTER (later.mtime < earlier.mtime) AS backdated,
       avg(later.mtime - earlier.mtime) / 3600 AS mean_hours, max(later.mtime - earlier.mtime) / 3600 AS max_hours
FROM arrivals AS later
ASOF JOIN arrivals AS earlier ON earlier.session_id = later.session_id AND earlier.step < later.step
GROUP BY ALL

WITH kept AS (
    SELECT * FROM tracker_points
    WHERE located AND timestamp_ns IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, tracker_num, timestamp_ns ORDER BY x, y, z) = 1
), steps AS (
    SELECT *, sqrt((x - lag(x) OVER w) ^ 2 + (y - lag(y) OVER w) ^ 2 + (z - lag(z) OVER w) ^ 2) AS metres,
           (timestamp_ns - lag(timestamp_ns) OVER w) / 1e9 AS seconds
    FROM kept
    WINDOW w AS (PARTITION BY session_id, tracker_num ORDER BY timestamp_ns)
)
SELECT session_id, tracker_num, count(*) AS points, coalesce(sum(metres), 0) AS path_m,
       (max(timestamp_ns) - min(timestamp_ns)) / 1e9 AS elapsed_s,
       sum(metres) / elapsed_s AS mean_speed, max(metres / seconds) AS max_speed
FROM steps
GROUP BY session_id, tracker_num

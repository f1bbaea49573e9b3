SELECT *, (sum(sessions) OVER week)::BIGINT AS sessions_7d, (sum(failures) OVER week)::BIGINT AS failures_7d,
       failures_7d / sessions_7d AS failed_rate_7d
FROM (
    SELECT station_id, session_date, count(*) AS sessions, count(*) FILTER (failed) AS failures
    FROM session_feed_dedup
    WHERE station_id IS NOT NULL AND session_date IS NOT NULL
    GROUP BY ALL
)
WINDOW week AS (PARTITION BY station_id ORDER BY session_date RANGE INTERVAL 6 DAYS PRECEDING)

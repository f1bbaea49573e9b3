-- A sweep over time: how many captures are running, and how many are running or ended under five minutes ago.
WITH captures AS (
    SELECT station_id, round(ts_stop * 1000)::BIGINT AS end_ms, end_ms - round(duration_s * 1000)::BIGINT AS start_ms
    FROM stage_kafka_sessions
    WHERE station_id IS NOT NULL AND ts_stop BETWEEN 0 AND 1e10 AND duration_s BETWEEN 0 AND 1e10
), changes AS (
    SELECT station_id, ms, sum(started) AS started, sum(ended) AS ended, sum(lapsed) AS lapsed
    FROM (
        SELECT station_id, unnest([start_ms, end_ms, end_ms + 300000]) AS ms,
               unnest([1, 0, 0]) AS started, unnest([0, 1, 0]) AS ended, unnest([0, 0, 1]) AS lapsed
        FROM captures
    )
    GROUP BY ALL
), swept AS (
    SELECT *, sum(started - ended) OVER so_far AS running, sum(started - lapsed) OVER so_far AS recent,
           lead(ms) OVER so_far - ms AS lasts_ms
    FROM changes
    WINDOW so_far AS (PARTITION BY station_id ORDER BY ms)
)
SELECT station_id, min(ms) AS start_ms, max(ms) - 300000 AS end_ms, sum(started)::BIGINT AS sessions,
       coalesce(sum(lasts_ms) FILTER (running > 0), 0)::BIGINT AS busy_ms
FROM (SELECT *, count(*) FILTER (recent = 0) OVER (PARTITION BY station_id ORDER BY ms DESC) AS block FROM swept)
GROUP BY station_id, block

WITH captures AS (
    SELECT upper(operator_code) AS operator_key, session_id, round(ts_stop * 1000)::BIGINT AS stop_ms,
           round(duration_s * 1000)::BIGINT AS length_ms, stop_ms - length_ms AS begin_ms
    FROM stage_kafka_sessions
    WHERE operator_code IS NOT NULL AND ts_stop BETWEEN 0 AND 1e10 AND duration_s BETWEEN 0 AND 1e10
), marked AS (
    SELECT *, begin_ms >= max(stop_ms) OVER (
        PARTITION BY operator_key ORDER BY begin_ms, session_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS after_break
    FROM captures
    WHERE length_ms > 0
)
SELECT operator_key, min(begin_ms) AS start_ms, max(stop_ms) AS end_ms, count(*) AS sessions,
       sum(length_ms)::BIGINT AS booked_ms, booked_ms - (end_ms - start_ms) AS excess_ms
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY operator_key ORDER BY begin_ms) AS block FROM marked)
GROUP BY operator_key, block
HAVING excess_ms > 0

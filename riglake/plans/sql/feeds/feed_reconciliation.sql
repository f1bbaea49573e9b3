WITH cells AS (
    SELECT source, session_id, field, if(field = 'operator_code', upper(value), value) AS value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM current_session_documents)
    UNPIVOT INCLUDE NULLS (
        value FOR field IN (station_id, operator_code, scenario, duration_s, size_gb, failed, session_date, hour)
    )
)
SELECT session_id, field,
       CASE WHEN s.value IS NULL THEN 'only_kafka' WHEN k.value IS NULL THEN 'only_stats' ELSE 'conflict' END AS kind
FROM cells AS k
JOIN cells AS s USING (session_id, field)
WHERE k.source = 'kafka_sessions' AND s.source = 'session_stats' AND k.value IS DISTINCT FROM s.value

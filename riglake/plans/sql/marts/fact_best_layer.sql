SELECT *
FROM fact_capture_sessions
QUALIFY row_number() OVER (
    PARTITION BY session_id
    ORDER BY list_position(['gold', 'silver', 'bronze', 'inbox'], layer) NULLS LAST, layer, operator_id
) = 1

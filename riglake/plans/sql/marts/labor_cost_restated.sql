WITH priced AS (
    SELECT s.month, operator_id, h.currency, s.currency AS current_currency, raw_hours,
           h.hourly_cost::DOUBLE AS rate_then, s.hourly_cost::DOUBLE AS current_rate
    FROM staffed_sessions AS s
    JOIN operator_history AS h USING (operator_id)
    WHERE session_date IS NOT NULL AND (version = 1 OR (valid_from AT TIME ZONE 'UTC')::DATE <= session_date)
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY version DESC) = 1
)
SELECT month, operator_id, currency, current_currency, count(*) AS sessions,
       coalesce(sum(raw_hours), 0) AS raw_hours,
       coalesce(sum(raw_hours * rate_then), 0) AS cost_then,
       coalesce(sum(raw_hours * current_rate), 0) AS cost_at_current_rate
FROM priced
GROUP BY ALL

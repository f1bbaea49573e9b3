-- Each feed session once, with the least of the staff records that match it.
SELECT session_id, session_date, strftime(session_date, '%Y-%m') AS month, shift, raw_hours, failed,
       operator_id, site_id, currency, hourly_cost
FROM session_feed_dedup
LEFT JOIN dim_operators ON upper(username) = upper(operator)
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY operator_id) = 1

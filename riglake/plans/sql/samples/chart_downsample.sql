SELECT session_id, table_name, series, floor(time_seconds)::BIGINT AS second_no,
       count(*) AS samples, min(y) AS y_min, max(y) AS y_max, avg(y) AS y_mean
FROM chart_values
WHERE isfinite(y) AND time_seconds BETWEEN 0 AND 1e9
GROUP BY ALL

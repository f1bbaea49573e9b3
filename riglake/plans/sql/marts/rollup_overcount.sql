SELECT session_date, count(*) AS fact_rows, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (copy_no = 2) AS inflated_sessions,
       coalesce(sum(raw_hours), 0) AS reported_hours,
       coalesce(sum(raw_hours) FILTER (copy_no = 1), 0) AS true_hours,
       fact_rows / sessions AS overcount_factor
FROM (SELECT *, row_number() OVER (PARTITION BY session_id) AS copy_no FROM fact_capture_sessions)
GROUP BY session_date

SELECT session_date, station_id,
       count(*) AS sessions_count,
       sum(f.raw_hours) AS raw_hours,
       sum(if(failed IS FALSE, f.raw_hours, 0)) AS accepted_hours_proxy,
       count(*) FILTER (failed) / count(*) AS failed_rate,
       count(*) FILTER (upload_success OR upload_status = 'success') / count(*) AS upload_success_rate
FROM fact_capture_sessions AS f
GROUP BY 1, 2

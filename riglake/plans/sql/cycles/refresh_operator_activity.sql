SELECT cycle_at, session_date, operator, full_name, site_id, rig_id, hourly_cost,
       count(*) AS sessions_count,
       sum(f.raw_hours) AS raw_hours,
       sum(if(failed IS FALSE, f.raw_hours, 0)) AS accepted_hours_proxy,
       count(*) FILTER (failed) / count(*) AS failed_rate,
       count(*) FILTER (upload_success OR upload_status = 'success') / count(*) AS upload_success_rate,
       sum(f.raw_hours) * coalesce(hourly_cost::DOUBLE, 0) AS labor_cost_proxy
FROM fact_by_cycle AS f
LEFT JOIN (
    SELECT DISTINCT cycle_at, session_id, layer FROM sync_cycles JOIN scanned_documents ON scanned_at <= cycle_at
) USING (cycle_at, session_id)
GROUP BY 1, 2, 3, 4, 5, 6, 7

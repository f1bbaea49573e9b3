SELECT ['shift', 'month', 'site', 'currency'][1 + bit_count(grouping(site_id, month, shift))] AS level,
       currency, site_id, month, shift, count(*) AS sessions,
       coalesce(sum(s.raw_hours), 0) AS raw_hours,
       coalesce(sum(s.raw_hours) FILTER (NOT failed), 0) AS accepted_hours,
       coalesce(sum(s.raw_hours * hourly_cost::DOUBLE), 0) AS labor_cost,
       labor_cost / nullif(accepted_hours, 0) AS cost_per_accepted_hour
FROM staffed_sessions AS s
GROUP BY currency, ROLLUP (site_id, month, shift)

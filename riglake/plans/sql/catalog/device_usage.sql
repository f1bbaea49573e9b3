SELECT device_kind, serial, count(DISTINCT session_id) AS sessions, count(DISTINCT device_key) AS slots,
       min(start_time) AS first_used, max(start_time) AS last_used
FROM catalog_devices
JOIN catalog_sessions USING (layer, session_id)
WHERE serial <> ''
GROUP BY ALL

-- The fact rows, less the columns of the stored copies, over everything known at each cycle.
WITH sessions AS (
    SELECT * FROM sync_cycles JOIN session_feed_rows ON loaded_at <= cycle_at
    QUALIFY row_number() OVER (
        PARTITION BY cycle_at, session_id ORDER BY source DESC, loaded_at DESC, mongo_id DESC
    ) = 1
), staff AS (
    SELECT cycle_at,
           max(as_text) FILTER (field = 'username') AS username,
           max(as_text) FILTER (field = 'full_name') AS full_name,
           max(as_text) FILTER (field = 'site_id') AS site_id,
           max(as_text) FILTER (field = 'rig_id') AS rig_id,
           max(as_money) FILTER (field = 'cost_profile.hourly_cost') AS hourly_cost
    FROM sync_cycles JOIN feed_values ON source = 'operators' AND extracted_at <= cycle_at
    GROUP BY cycle_at, doc_id, extracted_at
    QUALIFY row_number() OVER (PARTITION BY cycle_at, doc_id ORDER BY extracted_at DESC) = 1
)
SELECT sessions.*, full_name, site_id, rig_id, hourly_cost
FROM sessions
LEFT JOIN staff ON staff.cycle_at = sessions.cycle_at AND upper(username) = upper(operator)

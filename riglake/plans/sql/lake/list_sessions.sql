SELECT session_id, row_number() OVER (ORDER BY session_id DESC) AS list_position,
       0::BIGINT AS frame_count, NULL::VARCHAR AS start_time, NULL::VARCHAR AS end_time
FROM (SELECT DISTINCT session_id FROM tracker_positions WHERE session_id <> '')

SELECT session_id, count(*) AS frames, row_number() OVER (ORDER BY session_id DESC) AS list_position
FROM tracker_positions
GROUP BY session_id

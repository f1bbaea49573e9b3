SELECT round(avg(COLUMNS('^tracker_1_([xyz])$')), 4) AS 'avg_\1', count(*) AS frames
FROM tracker_positions
WHERE session_id = 'session_20250414_060000'

SELECT session_id, count(*) AS frame_count, min(timestamp_text) AS start_ts, max(timestamp_text) AS end_ts,
       min(frame_number) AS first_frame, max(frame_number) AS last_frame,
       round(avg(COLUMNS('^tracker_(\d)_([xyz])$')), 6) AS 'avg_t\1_\2',
       round((epoch_us(TRY_CAST(end_ts AS TIMESTAMP)) - epoch_us(TRY_CAST(start_ts AS TIMESTAMP))) / 1e5) / 10
           AS duration_s,
       start_ts[12:19] AS start_clock, end_ts[12:19] AS end_clock
FROM tracker_positions
GROUP BY session_id

SELECT * EXCLUDE (duration_s, start_clock, end_clock) REPLACE (coalesce(frame_count, 0) AS frame_count)
FROM (VALUES ('session_20250414_060000'), ('session_19990101_000000')) AS requested(session_id)
LEFT JOIN session_tracker_summary USING (session_id)
LEFT JOIN session_gripper_summary USING (session_id)

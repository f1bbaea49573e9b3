SELECT session_id, 'tracker_positions' AS table_name,
       unnest(['tracker_1_x', 'tracker_1_y', 'tracker_1_z']) AS series, frame_number::BIGINT AS x,
       unnest([tracker_1_x, tracker_1_y, tracker_1_z]) AS y, time_seconds
FROM tracker_positions
UNION ALL
SELECT session_id, table_name, unnest(['ouverture_mm', 'angle_deg']), t_ms, unnest([ouverture_mm, angle_deg]),
       time_seconds
FROM gripper_samples

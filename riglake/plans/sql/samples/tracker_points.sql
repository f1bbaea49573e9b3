-- One row per frame and tracker; located tells whether its position is finite.
SELECT *, coalesce(isfinite(x) AND isfinite(y) AND isfinite(z), false) AS located
FROM (
    SELECT session_id, unnest([1, 2, 3]) AS tracker_num, timestamp_text, time_seconds, frame_number, timestamp_ns,
           unnest([tracker_1_x, tracker_2_x, tracker_3_x]) AS x,
           unnest([tracker_1_y, tracker_2_y, tracker_3_y]) AS y,
           unnest([tracker_1_z, tracker_2_z, tracker_3_z]) AS z,
           unnest([tracker_1_qw, tracker_2_qw, tracker_3_qw]) AS qw,
           unnest([tracker_1_qx, tracker_2_qx, tracker_3_qx]) AS qx,
           unnest([tracker_1_qy, tracker_2_qy, tracker_3_qy]) AS qy,
           unnest([tracker_1_qz, tracker_2_qz, tracker_3_qz]) AS qz
    FROM tracker_positions
)

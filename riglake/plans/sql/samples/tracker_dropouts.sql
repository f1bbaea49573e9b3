SELECT session_id, tracker_num, min(frame_number) AS first_frame, max(frame_number) AS last_frame,
       count(*) AS lost_frames, good_frames_after > 0 AS recovered
FROM (
    SELECT *, count(*) FILTER (located) OVER (PARTITION BY session_id, tracker_num ORDER BY frame_number DESC)
               AS good_frames_after
    FROM (
        SELECT session_id, tracker_num, frame_number, bool_or(located) AS located
        FROM tracker_points
        WHERE frame_number IS NOT NULL
        GROUP BY ALL
    )
)
WHERE NOT located
GROUP BY session_id, tracker_num, good_frames_after

WITH readings AS (
    SELECT table_name, session_id, timestamp_ns AS ns, max(ouverture_mm) AS mm
    FROM gripper_samples
    WHERE isfinite(ouverture_mm) AND timestamp_ns IS NOT NULL
    GROUP BY ALL
)
SELECT t.*,
       if(timestamp_ns - a.ns <= 500000000, a.ns, NULL) AS pince1_ns, if(pince1_ns IS NULL, NULL, a.mm) AS pince1_mm,
       if(timestamp_ns - b.ns <= 500000000, b.ns, NULL) AS pince2_ns, if(pince2_ns IS NULL, NULL, b.mm) AS pince2_mm
FROM (
    SELECT session_id, timestamp_ns, min(frame_number) AS frame_number
    FROM tracker_positions
    WHERE timestamp_ns IS NOT NULL
    GROUP BY ALL
) AS t
ASOF LEFT JOIN (SELECT * FROM readings WHERE table_name = 'pince1_data') AS a
    ON a.session_id = t.session_id AND a.ns <= t.timestamp_ns
ASOF LEFT JOIN (SELECT * FROM readings WHERE table_name = 'pince2_data') AS b
    ON b.session_id = t.session_id AND b.ns <= t.timestamp_ns

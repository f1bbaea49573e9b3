SELECT serial, count(DISTINCT p.session_id) AS sessions, count(*) AS samples, count(*) FILTER (NOT located) AS lost,
       count(*) FILTER (
           isfinite(qw) AND isfinite(qx) AND isfinite(qy) AND isfinite(qz)
           AND sqrt(qw * qw + qx * qx + qy * qy + qz * qz) NOT BETWEEN 0.99 AND 1.01
       ) AS bad_rotations,
       lost / samples AS lost_rate
FROM tracker_points AS p
LEFT JOIN (
    SELECT session_id, tracker_key,
           arg_max(serial, list_position(['inbox', 'bronze', 'silver', 'gold'], layer)) AS serial
    FROM catalog_trackers
    WHERE serial <> ''
    GROUP BY ALL
) AS s ON s.session_id = p.session_id AND tracker_key = tracker_num::VARCHAR
GROUP BY serial

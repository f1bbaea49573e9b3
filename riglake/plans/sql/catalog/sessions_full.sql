SELECT s.*,
       (SELECT count(*) FROM catalog_cameras AS c WHERE c.layer = s.layer AND c.session_id = s.session_id)
           AS cameras_count,
       (SELECT count(*) FROM catalog_trackers AS t WHERE t.layer = s.layer AND t.session_id = s.session_id)
           AS trackers_count
FROM catalog_sessions AS s

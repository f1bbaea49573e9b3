SELECT * EXCLUDE (timestamp_ns, located) FROM tracker_points

SELECT * FROM session_feed_union QUALIFY source = max(source) OVER (PARTITION BY session_id)

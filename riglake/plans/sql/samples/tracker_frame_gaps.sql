SELECT session_id, count(*) AS row_count, count(*) - count(frame_number) AS unnumbered,
       count(DISTINCT frame_number) AS frames, row_count - unnumbered - frames AS repeated,
       count(*) FILTER (gap > 0) AS gaps,
       coalesce(sum(gap) FILTER (gap > 0), 0)::BIGINT AS missing_frames,
       coalesce(max(gap) FILTER (gap > 0), 0) AS longest_gap,
       nullif(max(pause), 0) AS longest_pause_ns
FROM (
    SELECT session_id, frame_number,
           frame_number::BIGINT - 1 - lag(frame_number) OVER (PARTITION BY session_id ORDER BY frame_number) AS gap,
           timestamp_ns - lag(timestamp_ns) OVER (PARTITION BY session_id ORDER BY timestamp_ns) AS pause
    FROM tracker_positions
)
GROUP BY session_id

SELECT request, numbered.*
FROM (
    SELECT row_number() OVER (ORDER BY frame_number, timestamp_ns, t) AS row_no, *
    FROM tracker_positions AS t
    WHERE session_id = 'session_20250414_060000'
) AS numbered
JOIN (VALUES ('a', 1, 100), ('b', 61, 61), ('c', 41, 140), ('d', 5001, 5025)) AS pages(request, first_row, last_row)
    ON row_no BETWEEN first_row AND last_row

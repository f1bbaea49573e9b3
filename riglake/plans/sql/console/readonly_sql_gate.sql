SELECT statement_no, outcome, row_count, if(row_count > 50000, 50000, row_count) AS bi_row_count, column_names
FROM (VALUES
    (1, 'ok', (SELECT count(DISTINCT session_id) FROM tracker_positions), 'session_id'),
    (2, 'ok', (SELECT count(*) FROM pince1_data WHERE sw = 'ON'), 'pince_id,sw'),
    (3, 'refused', NULL, NULL),
    (4, 'refused', NULL, NULL),
    (5, 'empty', NULL, NULL),
    (6, 'error', NULL, NULL),
    (7, 'error', NULL, NULL),
    (8, 'ok', (SELECT count(*) FROM pince2_data), 't_ms')
) AS outcomes(statement_no, outcome, row_count, column_names)

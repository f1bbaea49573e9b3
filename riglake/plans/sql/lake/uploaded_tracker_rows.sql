SELECT session_id, texts[1] AS timestamp_text, doubles[2] AS time_seconds, integers[3] AS timestamp_ns,
       TRY_CAST(integers[4] AS INTEGER) AS frame_number,
       doubles[5] AS tracker_1_x, doubles[6] AS tracker_1_y, doubles[7] AS tracker_1_z, doubles[8] AS tracker_1_qw,
       doubles[9] AS tracker_1_qx, doubles[10] AS tracker_1_qy, doubles[11] AS tracker_1_qz,
       doubles[12] AS tracker_2_x, doubles[13] AS tracker_2_y, doubles[14] AS tracker_2_z, doubles[15] AS tracker_2_qw,
       doubles[16] AS tracker_2_qx, doubles[17] AS tracker_2_qy, doubles[18] AS tracker_2_qz,
       doubles[19] AS tracker_3_x, doubles[20] AS tracker_3_y, doubles[21] AS tracker_3_z, doubles[22] AS tracker_3_qw,
       doubles[23] AS tracker_3_qx, doubles[24] AS tracker_3_qy, doubles[25] AS tracker_3_qz
FROM uploaded_fields
WHERE table_name = 'tracker_positions'

SELECT table_name, session_id, texts[1] AS timestamp_text, doubles[2] AS time_seconds, integers[3] AS timestamp_ns,
       integers[4] AS t_ms, texts[5] AS pince_id, texts[6] AS sw, doubles[7] AS ouverture_mm, doubles[8] AS angle_deg
FROM uploaded_fields
WHERE table_name <> 'tracker_positions'

WITH checked AS (
    SELECT table_name, session_id, if(table_name = 'tracker_positions', 25, 8) AS width, len(texts) AS fields,
           len([n FOR n IN range(2, 26) IF texts[n] IS NOT NULL AND CASE
               WHEN n = 4 AND table_name = 'tracker_positions' THEN TRY_CAST(integers[n] AS INTEGER) IS NULL
               WHEN n IN (3, 4) THEN integers[n] IS NULL
               WHEN n IN (2, 7, 8) OR table_name = 'tracker_positions' THEN doubles[n] IS NULL
           END]) AS spoiled
    FROM uploaded_fields
)
SELECT table_name, session_id, count(*) AS lines,
       count(*) FILTER (fields < width) AS short_lines, count(*) FILTER (fields > width) AS long_lines,
       count(*) FILTER (spoiled > 0) AS spoiled_lines, sum(spoiled)::BIGINT AS spoiled_values
FROM checked
GROUP BY ALL

SELECT table_name, data_columns, count(session_id) AS partition_count,
       coalesce(sum(row_count), 0)::BIGINT AS row_count
FROM (VALUES ('tracker_positions', 25), ('pince1_data', 8), ('pince2_data', 8)) AS t(table_name, data_columns)
LEFT JOIN stored_sessions USING (table_name)
GROUP BY ALL

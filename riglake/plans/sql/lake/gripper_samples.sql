SELECT 'pince1_data' AS table_name, * FROM pince1_data
UNION ALL
SELECT 'pince2_data', * FROM pince2_data

WITH changes AS (
    SELECT * EXCLUDE (raw_doc)
    FROM (
        SELECT *, [employee_code, full_name, username, role, site_id, rig_id, status, hourly_cost::VARCHAR, currency]
               AS content
        FROM operator_documents
    )
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY operator_id ORDER BY loaded_at)
)
SELECT operator_id, (row_number() OVER career)::INTEGER AS version, * EXCLUDE (operator_id, content, loaded_at),
       loaded_at AS valid_from, lead(loaded_at) OVER career AS valid_to
FROM changes
WINDOW career AS (PARTITION BY operator_id ORDER BY loaded_at)

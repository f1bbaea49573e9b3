WITH RECURSIVE nodes AS (
    SELECT session_dir, '' AS leaf_path, 0 AS depth, metadata_json::JSON AS node, 'OBJECT' AS node_type
    FROM uploaded_documents
    UNION ALL
    SELECT session_dir, leaf_path || '/' || replace(replace(child.key, '~', '~0'), '/', '~1'), depth + 1,
           child.value, child.type
    FROM (SELECT * FROM nodes WHERE node_type IN ('OBJECT', 'ARRAY')), json_each(node) AS child
)
SELECT session_dir, leaf_path, depth,
       CASE WHEN node_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN node_type = 'VARCHAR' THEN 'string'
            ELSE lower(node_type) END AS kind,
       CASE WHEN kind IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
       CASE WHEN kind = 'number' THEN node::DOUBLE END AS number_value,
       coalesce(regexp_matches(text_value, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d'), false) AS is_iso_date
FROM nodes
WHERE depth > 0 AND (node_type NOT IN ('OBJECT', 'ARRAY') OR node::VARCHAR IN ('{}', '[]'))

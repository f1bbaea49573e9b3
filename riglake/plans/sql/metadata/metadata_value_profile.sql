SELECT session_dir, meta_key,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
            ELSE lower(type) END AS kind,
       CASE kind WHEN 'array' THEN json_array_length(value) WHEN 'object' THEN list_unique(json_keys(value))
            WHEN 'string' THEN length(value ->> '$') END::INTEGER AS value_size,
       CASE kind WHEN 'null' THEN '—' WHEN 'array' THEN format('Array({})', value_size)
            WHEN 'object' THEN format('Objet ({} champs)', value_size) WHEN 'boolean' THEN value ->> '$'
            WHEN 'string' THEN (value ->> '$')[:80] || if(value_size > 80, '...', '') END AS preview,
       CASE WHEN kind = 'number' THEN value::DOUBLE END AS number_value
FROM uploaded_entries

SELECT *
FROM session_documents
QUALIFY row_number() OVER (PARTITION BY source, session_id ORDER BY loaded_at DESC, mongo_id DESC) = 1

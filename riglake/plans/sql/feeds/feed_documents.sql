-- Every document of the three feeds; doc is null unless it is a JSON object.
SELECT source, doc_id, extracted_at,
       CASE WHEN json_valid(doc) AND starts_with(ltrim(doc), '{') THEN doc END AS doc
FROM (
    SELECT 'kafka_sessions' AS source, * FROM kafka_session_docs
    UNION ALL
    SELECT 'session_stats', * FROM session_stat_docs
    UNION ALL
    SELECT 'operators', * FROM operator_docs
)

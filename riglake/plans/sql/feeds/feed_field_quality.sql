SELECT source, extracted_at, field, docs, docs - count(doc_id) AS missing,
       count(doc_id) - count(converted) AS unfit, count(converted) AS usable
FROM (
    SELECT *, unnest(['duration_s', 'size_gb', 'failed', 'date', 'hour']
                     || if(source = 'kafka_sessions', ['ts_stop'], ['upload_success', 'ingested_at'])) AS field
    FROM (SELECT source, loaded_at AS extracted_at, count(*) AS docs FROM session_documents GROUP BY ALL)
)
LEFT JOIN (
    SELECT source, extracted_at, field, doc_id,
           CASE WHEN field IN ('failed', 'upload_success') THEN as_flag::VARCHAR
                WHEN field = 'date' THEN as_day::VARCHAR WHEN field = 'hour' THEN as_int::VARCHAR
                WHEN field = 'ingested_at' THEN as_time::VARCHAR ELSE as_double::VARCHAR END AS converted
    FROM feed_values
) USING (source, extracted_at, field)
GROUP BY source, extracted_at, field, docs

WITH sightings AS (
    SELECT source, loaded_at AS seen_at, session_id AS key FROM session_documents
    UNION
    SELECT source, extracted_at, doc_id FROM feed_documents WHERE source = 'operators' AND doc IS NOT NULL
), keys AS (
    SELECT source, seen_at AS extracted_at, count(*) FILTER (is_first) AS inserted,
           count(*) FILTER (NOT is_first) AS updated
    FROM (SELECT *, seen_at = min(seen_at) OVER (PARTITION BY source, key) AS is_first FROM sightings)
    GROUP BY ALL
), docs AS (
    SELECT source, extracted_at, count(*) AS docs_read, count(*) FILTER (doc IS NULL) AS docs_rejected
    FROM feed_documents
    GROUP BY ALL
)
SELECT extracted_at, 'stage_' || source AS table_name,
       coalesce(docs_read, 0) AS docs_read, coalesce(docs_rejected, 0) AS docs_rejected,
       coalesce(inserted, 0) AS inserted, coalesce(updated, 0) AS updated,
       (sum(coalesce(inserted, 0)) OVER (PARTITION BY source ORDER BY extracted_at))::BIGINT AS total_rows
FROM (SELECT DISTINCT extracted_at, unnest(['kafka_sessions', 'session_stats', 'operators']) AS source FROM docs)
LEFT JOIN docs USING (source, extracted_at)
LEFT JOIN keys USING (source, extracted_at)

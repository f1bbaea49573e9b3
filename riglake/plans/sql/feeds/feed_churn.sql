WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY source ORDER BY extracted_at) AS extract_no
    FROM (
        SELECT 'kafka_sessions' AS source, * FROM kafka_session_docs
        UNION ALL
        SELECT 'session_stats', * FROM session_stat_docs
        UNION ALL
        SELECT 'operators', * FROM operator_docs
    )
)
SELECT source, max(extracted_at) AS extracted_at, count(doc) AS docs,
       count(*) FILTER (earlier_doc IS NULL) AS appeared,
       count(*) FILTER (doc <> earlier_doc) AS changed,
       count(*) FILTER (doc = earlier_doc) AS unchanged,
       count(*) FILTER (doc IS NULL) AS vanished
FROM numbered
FULL JOIN (SELECT source, doc_id, extract_no + 1 AS extract_no, doc AS earlier_doc FROM numbered)
    USING (source, doc_id, extract_no)
GROUP BY source, extract_no
HAVING docs > 0

-- Every usable document of the two session feeds as typed columns.
SELECT source,
       coalesce(max(as_id) FILTER (field = 'session_id'), doc_id) AS session_id,
       doc_id AS mongo_id,
       max(as_text) FILTER (field = 'station_id') AS station_id,
       max(as_text) FILTER (field = 'operator') AS operator_code,
       max(as_text) FILTER (field = 'scenario') AS scenario,
       max(as_double) FILTER (field = 'ts_stop') AS ts_stop,
       max(as_double) FILTER (field = 'duration_s') AS duration_s,
       max(as_double) FILTER (field = 'size_gb') AS size_gb,
       max(as_flag) FILTER (field = 'failed') AS failed,
       max(as_flag) FILTER (field = 'upload_success') AS upload_success,
       max(as_text) FILTER (field = 'upload_status') AS upload_status,
       max(as_day) FILTER (field = 'date') AS session_date,
       max(as_int) FILTER (field = 'hour') AS hour,
       max(as_text) FILTER (field = 'month') AS month,
       max(as_time) FILTER (field = 'ingested_at') AS ingested_at,
       doc AS raw_doc,
       extracted_at AS loaded_at
FROM feed_values
JOIN feed_documents USING (source, doc_id, extracted_at)
WHERE source <> 'operators'
GROUP BY source, doc_id, extracted_at, doc

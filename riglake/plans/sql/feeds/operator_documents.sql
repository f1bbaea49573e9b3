-- The staging row that each usable staff document gives.
SELECT doc_id AS operator_id,
       max(as_text) FILTER (field = 'employee_code') AS employee_code,
       max(as_text) FILTER (field = 'full_name') AS full_name,
       max(as_text) FILTER (field = 'username') AS username,
       max(as_text) FILTER (field = 'role') AS role,
       max(as_text) FILTER (field = 'site_id') AS site_id,
       max(as_text) FILTER (field = 'rig_id') AS rig_id,
       max(as_text) FILTER (field = 'status') AS status,
       max(as_money) FILTER (field = 'cost_profile.hourly_cost') AS hourly_cost,
       max(as_text) FILTER (field = 'cost_profile.currency') AS currency,
       json_merge_patch(doc, '{"password": null}')::VARCHAR AS raw_doc,
       extracted_at AS loaded_at
FROM feed_values
JOIN feed_documents USING (source, doc_id, extracted_at)
WHERE source = 'operators'
GROUP BY doc_id, extracted_at, doc

SELECT scanned_at AS cycle_at FROM layer_files UNION SELECT extracted_at FROM feed_documents

SELECT * EXCLUDE (raw_doc, loaded_at) FROM stage_operators

SELECT d.* FROM scanned_devices AS d JOIN changed_files AS c USING (scanned_at, file_path) WHERE c.loaded

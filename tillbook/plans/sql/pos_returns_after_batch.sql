SELECT * FROM pos_returns UNION ALL SELECT * EXCLUDE (source_file_size) FROM ingest_return_files

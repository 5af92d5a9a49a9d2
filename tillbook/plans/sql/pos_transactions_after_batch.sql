SELECT * FROM pos_transactions UNION ALL SELECT * EXCLUDE (source_file_size) FROM ingest_transaction_files

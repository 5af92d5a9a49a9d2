SELECT * REPLACE (nullif(regexp_extract(source_file, 'BATCH_[0-9A-F]{16}'), '') AS batch_id)
FROM pos_transactions_after_batch

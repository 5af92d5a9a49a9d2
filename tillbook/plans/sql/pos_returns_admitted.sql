SELECT * FROM pos_returns_after_batch
WHERE regexp_extract(source_file, 'BATCH_[0-9A-F]{16}') IN (SELECT batch_id FROM batch_decisions WHERE decision = 'LOADED')

SELECT feed, source_file, nullif(regexp_extract(source_file, 'BATCH_[0-9A-F]{16}'), '') AS batch_id,
    sum(data_rows)::BIGINT AS announced_rows, count() FILTER (is_accepted) AS accepted_rows,
    count() FILTER (NOT is_accepted) AS quarantined_rows,
    accepted_rows + quarantined_rows - announced_rows AS row_difference,
    CASE WHEN announced_rows ISNULL THEN 'UNANNOUNCED' WHEN row_difference != 0 THEN 'ROWS_DIFFER' ELSE 'MATCHED' END AS status
FROM (
    SELECT feed, parse_filename(file_path), data_rows, NULL FROM landing_file_ledger
    UNION ALL SELECT 'transactions', source_file, NULL, true FROM bronze_transactions_accepted_after_batch
    UNION ALL SELECT 'transactions', source_file, NULL, false FROM bronze_transactions_quarantine_after_batch
    UNION ALL SELECT 'returns', source_file, NULL, true FROM bronze_returns_accepted_after_batch
    UNION ALL SELECT 'returns', source_file, NULL, false FROM bronze_returns_quarantine_after_batch
) counted(feed, source_file, data_rows, is_accepted)
WHERE feed IN ('transactions', 'returns')
GROUP BY feed, source_file

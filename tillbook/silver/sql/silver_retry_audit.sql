SELECT record_hash, retry.copy_number::INTEGER AS retry_rank, retry.transaction_id, retry.batch_id,
    retry.ingestion_date, retry.data_quality_flag, retry.source_file, kept.source_file AS canonical_source_file,
    CASE kept.order_status
        WHEN 'Completed' THEN if(record_hash IN (SELECT record_hash FROM silver_fact_sales), 'fact_sales', 'fact_sales_review')
        WHEN 'Voided' THEN if(record_hash IN (SELECT record_hash FROM silver_voids WHERE is_trusted), 'fact_voids', 'fact_voids_review')
    END AS canonical_destination,
    'EXACT_POS_RETRY' AS duplicate_reason
FROM line_copies retry JOIN silver_transactions_deduplicated kept USING (record_hash)
WHERE retry.copy_number > 1

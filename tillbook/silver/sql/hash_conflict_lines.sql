-- The lines of every record hash that has several payloads; the hashes of these are left open.
SELECT record_hash, transaction_id, basket_id, product_id, quantity, net_revenue_eur, ingestion_date, source_file,
    source_row_count, distinct_payload_count, 'RECORD_HASH_REUSED_WITH_DIFFERENT_PAYLOAD' AS review_reason
FROM line_copies
WHERE distinct_payload_count > 1

SELECT record_hash, transaction_id, canonical_destination, count() AS removed_copies, 1::BIGINT AS kept_rows
FROM silver_retry_audit
GROUP BY record_hash, transaction_id, canonical_destination
ORDER BY removed_copies DESC, record_hash
LIMIT 50

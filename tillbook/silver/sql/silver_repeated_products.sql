SELECT basket_id, product_id, count(*) AS line_count, list(record_hash ORDER BY record_hash) AS record_hashes,
    'DUPLICATE_PRODUCT_LINE_WITHIN_BASKET' AS review_reason
FROM silver_transactions_deduplicated
GROUP BY basket_id, product_id
HAVING line_count > 1

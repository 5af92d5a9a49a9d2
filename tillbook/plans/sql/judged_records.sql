-- Every sale, void and return with its reasons for review, which are empty if it is trusted.
SELECT 'sale' AS record_type, record_hash AS record_id, order_date AS business_date, store_id, product_id,
    net_revenue_eur AS amount_eur, ifnull(array_to_string(reasons, '|'), '') AS review_reasons
FROM checked_lines WHERE order_status = 'Completed'
UNION ALL SELECT 'void', record_hash, order_date, store_id, product_id, net_revenue_eur, review_reasons FROM silver_voids
UNION ALL SELECT 'return', return_id, return_date, store_id, product_id, refund_amount_eur, review_reasons
    FROM checked_returns

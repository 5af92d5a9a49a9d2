SELECT transaction_id, list_sort(list(DISTINCT basket_id)) AS basket_ids, list_sort(list(DISTINCT store_id)) AS store_ids,
    list_sort(list(DISTINCT order_date::VARCHAR)) AS order_dates,
    list_sort(list(DISTINCT ifnull(customer_id, 'WALK_IN'))) AS customer_ids,
    list_sort(list(DISTINCT pos_terminal_id)) AS terminal_ids,
    count(DISTINCT row(basket_id, store_id, order_date, customer_id, source_system, order_status, pos_terminal_id,
        payment_type, membership_active, coupon_applied, coupon_code)) AS distinct_context_count,
    'TRANSACTION_ID_CONTEXT_CONFLICT' AS review_reason
FROM silver_transactions_deduplicated
GROUP BY transaction_id
HAVING distinct_context_count > 1

SELECT basket_id, list_sort(list(DISTINCT transaction_id)) AS transaction_ids,
    list_sort(list(DISTINCT store_id)) AS store_ids, list_sort(list(DISTINCT order_date::VARCHAR)) AS order_dates,
    list_sort(list(DISTINCT ifnull(customer_id, 'WALK_IN'))) AS customer_ids,
    count(DISTINCT row(transaction_id, store_id, order_date, customer_id, source_system, order_status, pos_terminal_id))
        AS distinct_context_count,
    'BASKET_ID_CONTEXT_CONFLICT' AS review_reason
FROM silver_transactions_deduplicated
GROUP BY basket_id
HAVING distinct_context_count > 1

SELECT record_hash, transaction_id, basket_id, order_date, store_id, pos_terminal_id, customer_id, product_id, quantity,
    unit_price_eur, discount_pct, net_revenue_eur, effective_price_eur, array_to_string(reasons, '|') AS review_reasons
FROM checked_lines
WHERE order_status = 'Completed' AND len(reasons) > 0

SELECT DISTINCT return_id, record_hash, sale.product_id, return_date, (return_date - order_date)::INTEGER AS days_to_return,
    return_quantity, quantity AS sold_quantity, refund_amount_eur, net_revenue_eur AS paid_eur,
    return_quantity > quantity OR refund_amount_eur > net_revenue_eur + 0.02 AS exceeds_sale
FROM bronze_returns_accepted back
JOIN bronze_transactions_accepted sale ON basket_id = original_basket_id AND sale.product_id = back.product_id
WHERE order_status = 'Completed' AND return_date - order_date BETWEEN 0 AND 30

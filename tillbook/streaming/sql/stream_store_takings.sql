SELECT store_id, order_date, count() AS line_count, sum(quantity)::BIGINT AS units_sold, sum(net_revenue_eur) AS takings_eur
FROM (
    SELECT DISTINCT record_hash, store_id, order_date, quantity, net_revenue_eur
    FROM bronze_transactions_accepted WHERE order_status = 'Completed' AND quantity > 0
)
GROUP BY ALL

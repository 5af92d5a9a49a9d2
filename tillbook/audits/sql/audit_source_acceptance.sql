SELECT check_name, count(offends) AS checked_count, count() FILTER (offends) AS observed_count,
    if(check_name = 'walk_in_rate', checked_count > 0 AND 100 * observed_count BETWEEN 8 * checked_count AND 12 * checked_count,
        observed_count = 0) AS passed
FROM (
    SELECT 'no_sundays', ifnull(isodow(order_date) = 7, false) FROM typed_transactions
    UNION ALL SELECT 'walk_in_rate', count(customer_id) < count() FROM typed_transactions WHERE basket_id > '' GROUP BY basket_id
    UNION ALL SELECT 'transaction_context', count(DISTINCT row(basket_id, store_id, order_date, customer_id)) > 1
        FROM typed_transactions WHERE transaction_id > '' GROUP BY transaction_id
    UNION ALL SELECT 'orphan_retries', ifnull(record_hash, '') = '' OR count() OVER (PARTITION BY record_hash) = 1
        FROM typed_transactions QUALIFY 'INFO:DUPLICATE_TXN' IN data_quality_flag
    UNION ALL SELECT 'over_refunds', ifnull(refund_amount_eur - exact_unit_price::DECIMAL(38, 4) * return_quantity > 0.011, false)
        FROM typed_returns
    UNION ALL SELECT unnest(['no_sundays', 'walk_in_rate', 'transaction_context', 'orphan_retries', 'over_refunds']), NULL
) cases(check_name, offends)
GROUP BY check_name

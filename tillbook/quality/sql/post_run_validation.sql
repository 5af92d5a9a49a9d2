SELECT check_name, actual_value,
    CASE check_name WHEN 'sales_populated' THEN actual_value > 0
        WHEN 'business_date_loaded' THEN ifnull(actual_value >= 0, false) ELSE actual_value = 0 END AS passed
FROM (
    SELECT lower(layer) || '_gate', count() FILTER (severity = 'CRITICAL' AND status = 'FAILED')
        FROM quality_check_order GROUP BY layer
    UNION ALL SELECT 'transaction_reconciliation', reconciliation_difference FROM silver_transaction_reconciliation
    UNION ALL SELECT 'return_reconciliation', reconciliation_difference FROM silver_return_reconciliation
    UNION ALL SELECT 'sales_populated', count() FROM silver_fact_sales
    UNION ALL SELECT 'business_date_loaded', max(order_date) - DATE '2025-08-30' FROM silver_fact_sales
) checks(check_name, actual_value)

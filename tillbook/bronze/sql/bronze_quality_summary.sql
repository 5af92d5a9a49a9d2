SELECT dataset_name, count(errors) AS raw_rows,
    count(*) FILTER (errors = '') AS accepted_rows,
    count(*) FILTER (errors != '') AS quarantined_rows,
    count(*) FILTER (errors = '' AND warnings != '') AS warning_rows,
    round((100 * quarantined_rows / nullif(raw_rows, 0))::DECIMAL(30, 10), 4)::DECIMAL(9, 4) AS quarantine_rate_pct
FROM (
    SELECT 'pos_transactions', quarantine_reasons, warning_codes FROM judged_transactions
    UNION ALL SELECT 'pos_returns', quarantine_reasons, warning_codes FROM judged_returns
    UNION ALL SELECT 'store_master', quarantine_reasons, '' FROM bronze_stores
    UNION ALL SELECT 'customer_master', quarantine_reasons, warning_codes FROM bronze_customers
    UNION ALL SELECT 'product_master', quarantine_reasons, '' FROM bronze_products
    UNION ALL SELECT 'price_history', quarantine_reasons, '' FROM bronze_price_history
    UNION ALL SELECT unnest(['pos_transactions', 'pos_returns', 'store_master', 'customer_master', 'product_master',
        'price_history']), NULL, NULL
) verdicts(dataset_name, errors, warnings)
GROUP BY dataset_name

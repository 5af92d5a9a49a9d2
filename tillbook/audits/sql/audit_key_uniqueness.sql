SELECT dataset_name, key_name, sum(copies)::BIGINT AS row_count,
    ifnull(sum(copies) FILTER (id ISNULL), 0)::BIGINT AS null_keys, count(id) AS distinct_keys,
    row_count - null_keys - distinct_keys AS surplus_rows, count(id) FILTER (copies > 1) AS repeated_keys,
    ifnull(max(copies) FILTER (id NOTNULL), 0) AS largest_group
FROM (
    SELECT dataset_name, key_name, nullif(text, '') AS id, count() AS copies FROM (
        SELECT 'pos_transactions', 'record_hash', record_hash FROM typed_transactions
        UNION ALL SELECT 'pos_returns', 'return_id', return_id FROM typed_returns
        UNION ALL SELECT 'store_master', 'store_id', store_id FROM bronze_stores
        UNION ALL SELECT 'product_master', 'product_id', product_id FROM bronze_products
        UNION ALL SELECT 'customer_master', 'customer_id', customer_id FROM bronze_customers
        UNION ALL SELECT 'customer_master', 'loyalty_card_id', loyalty_card_id FROM bronze_customers
        UNION ALL SELECT 'price_history', 'product_id,effective_from', nullif(product_id, '') || effective_from
            FROM bronze_price_history
    ) ids(dataset_name, key_name, text)
    GROUP BY ALL
    UNION ALL
    SELECT *, NULL, 0 FROM (VALUES ('pos_transactions', 'record_hash'), ('pos_returns', 'return_id'),
        ('store_master', 'store_id'), ('product_master', 'product_id'), ('customer_master', 'customer_id'),
        ('customer_master', 'loyalty_card_id'), ('price_history', 'product_id,effective_from'))
)
GROUP BY dataset_name, key_name

WITH used AS (
    SELECT dataset_name, source_file, unnest(['store_id', 'product_id', 'customer_id']) AS column_name,
        unnest([store_id, product_id, customer_id]) AS missing_id
    FROM (
        SELECT 'pos_transactions' AS dataset_name, * FROM typed_transactions
        UNION ALL BY NAME SELECT 'pos_returns' AS dataset_name, * FROM typed_returns
    )
), known(column_name, missing_id) AS (
    SELECT 'store_id', store_id FROM bronze_stores
    UNION SELECT 'product_id', product_id FROM bronze_products
    UNION SELECT 'customer_id', customer_id FROM bronze_customers
)
SELECT dataset_name, column_name, missing_id, count() AS affected_rows, min(source_file) AS first_source_file
FROM used ANTI JOIN known USING (column_name, missing_id)
WHERE missing_id > ''
GROUP BY ALL

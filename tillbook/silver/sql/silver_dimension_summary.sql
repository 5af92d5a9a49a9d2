SELECT * FROM (VALUES
    ('silver_dim_store', (SELECT count(*) FROM bronze_stores WHERE is_accepted), (SELECT count(*) FROM silver_dim_store),
        (SELECT count(*) FROM master_conflict_counts WHERE review_reason LIKE '%STORE%')),
    ('silver_dim_customer', (SELECT count(*) FROM bronze_customers WHERE is_accepted),
        (SELECT count(*) FROM silver_dim_customer), (SELECT count(*) FROM silver_customer_review)),
    ('silver_dim_product', (SELECT count(*) FROM bronze_products WHERE is_accepted),
        (SELECT count(*) FROM silver_dim_product),
        (SELECT count(*) FROM master_conflict_counts WHERE review_reason LIKE '%PRODUCT%')),
    ('silver_dim_price', (SELECT count(*) FROM bronze_price_history WHERE is_accepted),
        (SELECT count(*) FROM silver_dim_price), (SELECT count(*) FROM silver_price_review)),
    ('silver_dim_terminal', (SELECT count(DISTINCT terminal_id) FROM terminal_claims),
        (SELECT count(*) FROM silver_dim_terminal), (SELECT count(*) FROM silver_terminal_review))
) counts(dataset_name, bronze_rows, silver_rows, review_keys)

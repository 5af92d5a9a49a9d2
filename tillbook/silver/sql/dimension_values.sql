-- One row per compared value of each trusted store, customer, product and price.
SELECT 'silver_dim_store' AS dimension_name, business_key, name, nullif(value, '') AS value
FROM (SELECT store_id AS business_key, COLUMNS(* EXCLUDE (source_row_count))::VARCHAR FROM silver_dim_store)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (business_key))))
UNION ALL SELECT 'silver_dim_customer', business_key, name, value
FROM (SELECT customer_id AS business_key, COLUMNS(* EXCLUDE (source_row_count))::VARCHAR FROM silver_dim_customer)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (business_key))))
UNION ALL SELECT 'silver_dim_product', business_key, name, value
FROM (SELECT product_id AS business_key, COLUMNS(* EXCLUDE (source_row_count))::VARCHAR FROM silver_dim_product)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (business_key))))
UNION ALL SELECT 'silver_dim_price', business_key, name, value
FROM (
    SELECT product_id || '|' || effective_from AS business_key, COLUMNS(* EXCLUDE (exact_duplicate_count))::VARCHAR
    FROM silver_dim_price
) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (business_key))))

-- The trusted sales with what the dimensions say about them.
SELECT sale.*, strftime(order_date, '%Y-%m') AS year_month, product_name, category, subcategory, city, region,
    size_class, age_group
FROM silver_fact_sales sale
JOIN silver_dim_product USING (product_id)
JOIN silver_dim_store USING (store_id)
LEFT JOIN silver_dim_customer USING (customer_id)

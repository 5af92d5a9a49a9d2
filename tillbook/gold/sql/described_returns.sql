-- The trusted returns with what the catalogue says about them.
SELECT back.*, strftime(return_date, '%Y-%m') AS year_month, product_name, category
FROM silver_fact_returns back JOIN silver_dim_product USING (product_id)

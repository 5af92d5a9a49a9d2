SELECT revenue_rank, product_id, product_name, net_sales_eur, revenue_share_pct, cumulative_revenue_share_pct, pareto_class
FROM gold_product_pareto JOIN silver_dim_product USING (product_id)
WHERE revenue_rank <= 25

WITH shares AS (
    SELECT *, row_number() OVER by_revenue AS revenue_rank,
        row_number() OVER (ORDER BY -units_sold, product_id) AS units_rank,
        round((100 * net_sales_eur / nullif(sum(net_sales_eur) OVER (), 0))::DECIMAL(30, 10), 4) AS revenue_share_pct,
        round((100 * sum(net_sales_eur) OVER by_revenue / nullif(sum(net_sales_eur) OVER (), 0))::DECIMAL(30, 10), 4)
            AS cumulative_revenue_share_pct
    FROM (
        SELECT product_id, ifnull(sum(net_sales_eur), 0) AS net_sales_eur, ifnull(sum(quantity), 0)::BIGINT AS units_sold
        FROM silver_dim_product LEFT JOIN silver_fact_sales USING (product_id) GROUP BY ALL
    )
    WINDOW by_revenue AS (ORDER BY -net_sales_eur, product_id)
)
SELECT *, if(cumulative_revenue_share_pct <= 80, 'A - Core revenue',
    if(cumulative_revenue_share_pct <= 95, 'B - Supporting revenue', 'C - Long tail')) AS pareto_class
FROM shares

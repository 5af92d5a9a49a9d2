WITH sold AS (SELECT ifnull(sum(net_sales_eur), 0) FROM silver_fact_sales),
refunded AS (SELECT ifnull(sum(refund_amount_eur), 0) FROM silver_fact_returns)
SELECT figure, silver_total::DECIMAL(20, 2) AS silver_total, ifnull(mart_total, 0)::DECIMAL(20, 2) AS gold_total,
    (gold_total - silver_total)::DECIMAL(20, 2) AS difference
FROM (
    SELECT 'daily_sales_revenue', (FROM sold), sum(net_sales_eur) FROM gold_daily_sales
    UNION ALL SELECT 'basket_revenue', (FROM sold), sum(net_sales_eur) FROM gold_basket_analysis
    UNION ALL SELECT 'store_revenue', (FROM sold), sum(net_sales_eur) FROM gold_store_performance
    UNION ALL SELECT 'product_revenue', (FROM sold), sum(net_sales_eur) FROM gold_product_performance
    UNION ALL SELECT 'hourly_revenue', (FROM sold), sum(net_sales_eur) FROM gold_hourly_traffic
    UNION ALL SELECT 'identified_customer_revenue',
        (SELECT ifnull(sum(net_sales_eur), 0) FROM silver_fact_sales WHERE customer_id NOTNULL), sum(lifetime_sales_eur)
        FROM gold_customer_ltv
    UNION ALL SELECT 'product_refund', (FROM refunded), sum(refund_amount_eur) FROM gold_product_performance
    UNION ALL SELECT 'return_reason_refund', (FROM refunded), sum(refund_amount_eur) FROM gold_return_analysis
    UNION ALL SELECT 'return_reason_unit', (SELECT ifnull(sum(return_quantity), 0)::BIGINT FROM silver_fact_returns),
        sum(returned_units)::BIGINT FROM gold_return_analysis
) totals(figure, silver_total, mart_total)

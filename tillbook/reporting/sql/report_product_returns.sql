WITH by_name AS (
    SELECT product_name, (SELECT min(category) FROM silver_dim_product WHERE product_name = event.product_name) AS category,
        sum(net_sales_eur) AS revenue_eur, sum(discount_amount_eur) AS discounts_eur, sum(quantity)::BIGINT AS units_sold,
        sum(return_quantity)::BIGINT AS returned_units, sum(refund_amount_eur) AS refunds_eur,
        revenue_eur / units_sold AS average_selling_price, returned_units / units_sold AS unit_return_rate
    FROM trade_events event GROUP BY product_name
)
SELECT *, row_number() OVER (ORDER BY unit_return_rate DESC NULLS LAST, product_name) AS return_rate_position FROM by_name

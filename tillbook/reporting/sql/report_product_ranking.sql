SELECT ifnull(category, '(all)') AS category, product_id,
    dense_rank() OVER (PARTITION BY event.category ORDER BY sum(net_sales_eur) DESC) AS product_revenue_rank,
    sum(net_sales_eur) AS revenue_eur, sum(quantity)::BIGINT AS units_sold, revenue_eur / units_sold AS average_selling_price,
    sum(discount_amount_eur) / sum(pre_discount_sales_eur) AS discount_rate,
    sum(return_quantity) / units_sold AS unit_return_rate
FROM trade_events event
GROUP BY product_id, ROLLUP (event.category)

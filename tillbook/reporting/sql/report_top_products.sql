SELECT ifnull(store_id, '(all)') AS store_id, product_name, sum(net_sales_eur) AS revenue_eur,
    sum(quantity)::BIGINT AS units_sold, dense_rank() OVER rivals AS revenue_rank,
    revenue_eur / units_sold AS average_selling_price, sum(discount_amount_eur) / sum(pre_discount_sales_eur) AS discount_rate,
    sum(return_quantity) / units_sold AS unit_return_rate
FROM trade_events event
GROUP BY product_name, ROLLUP (event.store_id)
WINDOW rivals AS (PARTITION BY event.store_id ORDER BY sum(net_sales_eur) DESC)
QUALIFY rank() OVER rivals <= 10

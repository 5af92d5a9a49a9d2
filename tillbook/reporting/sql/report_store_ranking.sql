WITH selections AS (
    SELECT ifnull(category, '(all)') AS category, store_id, any_value(city) AS city, sum(net_sales_eur) AS revenue_eur,
        sum(quantity)::BIGINT AS units_sold, count(DISTINCT transaction_id) AS transactions,
        count(DISTINCT basket_id) AS baskets, revenue_eur / baskets AS average_basket_value,
        sum(return_quantity) / units_sold AS unit_return_rate
    FROM trade_events event GROUP BY store_id, ROLLUP (event.category)
)
SELECT *, dense_rank() OVER rivals AS revenue_rank, rank() OVER rivals <= 10 AS is_top_10
FROM selections
WINDOW rivals AS (PARTITION BY category ORDER BY revenue_eur DESC)

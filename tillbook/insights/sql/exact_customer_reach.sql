-- The true counts that the reach sketches estimate.
SELECT ifnull(year_month, '(all)') AS year_month, ifnull(store_id, '(all)') AS store_id, ifnull(category, '(all)') AS category,
    count() AS sales_line_count, count(DISTINCT basket_id) AS baskets, count(DISTINCT customer_id) AS customers
FROM described_sales sale
GROUP BY CUBE (sale.year_month, sale.store_id, sale.category)
HAVING count() > 0

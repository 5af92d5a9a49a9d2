WITH RECURSIVE everything AS (SELECT count(DISTINCT basket_id) AS baskets FROM silver_fact_sales),
common AS (
    SELECT basket_id, product_id, count() OVER (PARTITION BY product_id) AS holders FROM silver_fact_sales
    QUALIFY holders >= 5 AND 200 * holders >= (FROM everything)
), subsets(basket_id, items, chance) AS (
    SELECT basket_id, [product_id], holders / (FROM everything) FROM common
    UNION ALL
    SELECT basket_id, list_append(items, product_id) AS larger, chance * holders / (FROM everything)
    FROM subsets JOIN common USING (basket_id)
    WHERE product_id > items[-1]
    QUALIFY count() OVER (PARTITION BY larger) >= greatest(5, (FROM everything) / 200)
)
SELECT array_to_string(items, '|') AS itemset, len(items)::INTEGER AS item_count, count() AS basket_count,
    count() / (FROM everything) AS support, count() / (FROM everything) / any_value(chance) AS lift
FROM subsets
WHERE len(items) > 1
GROUP BY items

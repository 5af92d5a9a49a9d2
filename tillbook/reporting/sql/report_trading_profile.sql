SELECT ifnull(store_id, '(all)') AS store_id, profile, slot::INTEGER AS slot, sum(net_sales_eur) AS revenue_eur,
    count(DISTINCT basket_id) AS baskets, nullif(count(DISTINCT basket_id) FILTER (is_self_checkout), 0) AS self_checkout_baskets,
    revenue_eur / baskets AS average_basket_value, self_checkout_baskets / baskets AS self_checkout_basket_share
FROM (
    SELECT *, unnest(['hour', 'weekday']) AS profile, unnest([hour(order_timestamp), isodow(order_date)]) AS slot
    FROM silver_fact_sales
) sale
GROUP BY profile, sale.slot, ROLLUP (sale.store_id)

SELECT ifnull(year_month, '(all)') AS year_month, ifnull(store_id, '(all)') AS store_id, ifnull(category, '(all)') AS category,
    sum(net_sales_eur) AS revenue_eur, sum(quantity)::BIGINT AS units_sold, nullif(count(DISTINCT basket_id), 0) AS baskets,
    sum(refund_amount_eur) AS refunds_eur, sum(return_quantity)::BIGINT AS returned_units,
    revenue_eur / baskets AS average_basket_value, revenue_eur / units_sold AS average_selling_price,
    sum(discount_amount_eur) / sum(pre_discount_sales_eur) AS discount_rate, returned_units / units_sold AS unit_return_rate,
    nullif(count(DISTINCT basket_id) FILTER (is_self_checkout), 0) / baskets AS self_checkout_basket_share
FROM trade_events event
GROUP BY CUBE (event.year_month, event.store_id, event.category)
HAVING count() > 0

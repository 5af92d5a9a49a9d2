SELECT category, sum(net_sales_eur) AS revenue_eur, sum(pre_discount_sales_eur) AS gross_revenue_eur,
    sum(discount_amount_eur) AS discounts_eur, sum(quantity)::BIGINT AS units_sold,
    sum(net_sales_eur) FILTER (is_promo_period) AS promotion_revenue_eur,
    revenue_eur - ifnull(promotion_revenue_eur, 0) AS non_promotion_revenue_eur,
    sum(net_sales_eur) FILTER (is_self_checkout) AS self_checkout_revenue_eur,
    sum(net_sales_eur) FILTER (customer_id ISNULL) AS walk_in_revenue_eur,
    sum(net_sales_eur) FILTER (customer_id NOTNULL) AS registered_revenue_eur,
    nullif(count(return_id), 0) AS return_events, sum(return_quantity)::BIGINT AS returned_units,
    sum(refund_amount_eur) AS refunds_eur, revenue_eur / units_sold AS average_selling_price,
    discounts_eur / gross_revenue_eur AS discount_rate,
    promotion_revenue_eur / nullif(revenue_eur, 0) AS promotion_revenue_share, returned_units / units_sold AS unit_return_rate
FROM trade_events
GROUP BY category

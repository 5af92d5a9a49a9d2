SELECT store_id, count(*) AS basket_count, count(DISTINCT customer_id) AS identified_customer_count,
    count(*) FILTER (customer_type = 'Walk-in') AS walk_in_baskets,
    count(*) FILTER (customer_type = 'Loyalty Member') AS member_baskets,
    basket_count - walk_in_baskets - member_baskets AS registered_nonmember_baskets,
    ifnull(sum(net_sales_eur) FILTER (customer_type = 'Walk-in'), 0) AS walk_in_sales_eur,
    ifnull(sum(net_sales_eur) FILTER (customer_type = 'Loyalty Member'), 0) AS member_sales_eur,
    sum(net_sales_eur) - walk_in_sales_eur - member_sales_eur AS registered_nonmember_sales_eur,
    count(*) FILTER (is_self_checkout) AS self_checkout_baskets,
    count(*) FILTER (is_promo_period) AS promo_period_baskets,
    count(*) FILTER (coupon_applied) AS coupon_baskets,
    round((100 * walk_in_baskets / basket_count)::DECIMAL(30, 10), 2) AS walk_in_basket_share_pct,
    round((100 * member_baskets / basket_count)::DECIMAL(30, 10), 2) AS member_basket_share_pct,
    round((100 * self_checkout_baskets / basket_count)::DECIMAL(30, 10), 2) AS self_checkout_basket_share_pct,
    round((100 * promo_period_baskets / basket_count)::DECIMAL(30, 10), 2) AS promo_basket_share_pct,
    round(avg(net_sales_eur)::DECIMAL(30, 10), 2) AS average_basket_value_eur,
    round(avg(total_units)::DECIMAL(30, 10), 2) AS average_units_per_basket,
    quantile_disc(net_sales_eur, 0.5) AS median_basket_value_eur
FROM gold_basket_analysis
GROUP BY store_id

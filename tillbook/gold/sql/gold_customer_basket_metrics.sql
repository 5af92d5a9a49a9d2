SELECT customer_id, count(*) AS lifetime_baskets, count(DISTINCT order_date) AS active_purchase_days,
    sum(total_units)::BIGINT AS lifetime_units, sum(discount_amount_eur) AS lifetime_discount_amount_eur,
    sum(net_sales_eur) AS lifetime_sales_eur,
    round((100 * lifetime_discount_amount_eur / sum(pre_discount_sales_eur))::DECIMAL(30, 10), 2) AS lifetime_discount_rate_pct,
    round((100 * sum(private_label_sales_eur) / nullif(lifetime_sales_eur, 0))::DECIMAL(30, 10), 2)
        AS private_label_sales_share_pct,
    round(avg(100 * is_promo_period::INTEGER)::DECIMAL(30, 10), 2) AS promo_basket_share_pct,
    round(avg(100 * coupon_applied::INTEGER)::DECIMAL(30, 10), 2) AS coupon_basket_share_pct,
    round(avg(100 * is_self_checkout::INTEGER)::DECIMAL(30, 10), 2) AS self_checkout_basket_share_pct,
    round(avg(net_sales_eur)::DECIMAL(30, 10), 2) AS average_basket_value_eur,
    round(avg(total_units)::DECIMAL(30, 10), 2) AS average_units_per_basket,
    quantile_disc(net_sales_eur, 0.5) AS median_basket_value_eur
FROM gold_basket_analysis
WHERE customer_type != 'Walk-in'
GROUP BY customer_id

WITH trade AS (
    SELECT product_id, product_name, category, price_band, min(order_date) AS first_sales_date,
        max(order_date) AS last_sales_date, count(DISTINCT order_date) AS active_sales_days,
        count(DISTINCT basket_id) AS sales_basket_count, ifnull(sum(quantity), 0)::BIGINT AS units_sold,
        ifnull(sum(COLUMNS('^(pre_discount_sales|discount_amount|net_sales)_eur$')), 0),
        ifnull(sum(net_sales_eur) FILTER (is_promo_period), 0) AS promo_period_sales_eur,
        ifnull(sum(net_sales_eur) FILTER (is_self_checkout), 0) AS self_checkout_sales_eur,
        ifnull(sum(net_sales_eur) FILTER (membership_active), 0) AS member_sales_eur,
        ifnull(sum(net_sales_eur) FILTER (customer_id ISNULL), 0) AS walk_in_sales_eur
    FROM silver_dim_product LEFT JOIN silver_fact_sales USING (product_id) GROUP BY ALL
), taken_back AS (
    SELECT product_id, count(return_id) AS return_event_count, ifnull(sum(return_quantity), 0)::BIGINT AS returned_units,
        ifnull(sum(refund_amount_eur), 0) AS refund_amount_eur,
        round(avg(days_to_return)::DECIMAL(30, 10), 2) AS average_days_to_return
    FROM silver_dim_product LEFT JOIN silver_fact_returns USING (product_id) GROUP BY ALL
)
SELECT * EXCLUDE (pre_discount_sales_eur), net_sales_eur - refund_amount_eur AS retained_sales_after_refunds_eur,
    round((net_sales_eur / nullif(units_sold, 0))::DECIMAL(30, 10), 2) AS weighted_average_selling_price_eur,
    round((100 * discount_amount_eur / nullif(pre_discount_sales_eur, 0))::DECIMAL(30, 10), 2) AS weighted_discount_rate_pct,
    round((100 * promo_period_sales_eur / nullif(net_sales_eur, 0))::DECIMAL(30, 10), 2) AS promo_sales_share_pct,
    round((100 * refund_amount_eur / nullif(net_sales_eur, 0))::DECIMAL(30, 10), 2) AS refund_rate_pct,
    round((100 * returned_units / nullif(units_sold, 0))::DECIMAL(30, 10), 2) AS returned_unit_rate_pct,
    round((100 * sales_basket_count / (SELECT nullif(count(DISTINCT basket_id), 0) FROM silver_fact_sales))::DECIMAL(30, 10), 4)
        AS basket_penetration_pct
FROM trade JOIN taken_back USING (product_id)

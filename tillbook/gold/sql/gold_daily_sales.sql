WITH cells AS (
    SELECT order_date, store_id, category, subcategory, city AS store_city, region AS store_region,
        week(order_date)::INTEGER AS calendar_week, (dayofweek(order_date) + 1)::INTEGER AS weekday_number,
        count(*) AS sales_line_count, sum(quantity)::BIGINT AS units_sold,
        sum(COLUMNS('^(pre_discount_sales|discount_amount|net_sales|net_sales_ex_vat|vat_amount)_eur$'))::DECIMAL(18, 2),
        sum(net_sales_eur * is_private_label::INTEGER)::DECIMAL(18, 2) AS private_label_sales_eur,
        count(DISTINCT basket_id) AS category_basket_count,
        count(DISTINCT basket_id) FILTER (customer_id ISNULL) AS category_walk_in_baskets,
        count(DISTINCT basket_id) FILTER (membership_active) AS category_member_baskets,
        count(DISTINCT basket_id) FILTER (customer_id NOTNULL AND NOT membership_active)
            AS category_registered_nonmember_baskets,
        count(DISTINCT customer_id) AS category_identified_customers
    FROM described_sales GROUP BY ALL
)
SELECT *,
    round((net_sales_eur / category_basket_count)::DECIMAL(30, 10), 2) AS category_revenue_per_basket_eur,
    round((net_sales_eur / units_sold)::DECIMAL(30, 10), 2) AS weighted_average_selling_price_eur,
    round((100 * discount_amount_eur / pre_discount_sales_eur)::DECIMAL(30, 10), 2) AS weighted_discount_rate_pct,
    round((100 * private_label_sales_eur / nullif(net_sales_eur, 0))::DECIMAL(30, 10), 2) AS private_label_sales_share_pct
FROM cells

WITH baskets AS (
    SELECT basket_id, transaction_id, order_date, min(order_timestamp) AS order_timestamp,
        hour(min(order_timestamp))::INTEGER AS order_hour, (dayofweek(order_date) + 1)::INTEGER AS weekday_number,
        store_id, size_class AS store_size_class, customer_id, customer_type, age_group AS customer_age_group, payment_type,
        bool_or(is_self_checkout) AS is_self_checkout, bool_or(coupon_applied) AS coupon_applied,
        bool_or(is_promo_period) AS is_promo_period, bool_or(is_late_arrival) AS contains_late_arrival,
        count(*) AS line_item_count, count(DISTINCT category) AS distinct_category_count,
        sum(quantity)::BIGINT AS total_units,
        sum(COLUMNS('^(pre_discount_sales|discount_amount|net_sales|net_sales_ex_vat|vat_amount)_eur$'))::DECIMAL(18, 2),
        sum(net_sales_eur * is_private_label::INTEGER)::DECIMAL(18, 2) AS private_label_sales_eur,
        count(DISTINCT product_id) AS products
    FROM described_sales GROUP BY ALL
)
SELECT * EXCLUDE (products),
    round((100 * discount_amount_eur / nullif(pre_discount_sales_eur, 0))::DECIMAL(30, 10), 2) AS discount_rate_pct,
    round((100 * private_label_sales_eur / nullif(net_sales_eur, 0))::DECIMAL(30, 10), 2) AS private_label_sales_share_pct,
    round((net_sales_eur / total_units)::DECIMAL(30, 10), 2) AS revenue_per_unit_eur,
    CASE WHEN products > 12 THEN 'Large' WHEN products > 5 THEN 'Medium' WHEN products > 1 THEN 'Small'
        ELSE 'Single-item' END AS basket_size_segment,
    ['Under EUR 10', 'EUR 10-29.99', 'EUR 30-59.99', 'EUR 60-99.99', 'EUR 100+'][
        1 + len([step FOR step IN [10, 30, 60, 100] IF net_sales_eur >= step])] AS basket_value_segment
FROM baskets

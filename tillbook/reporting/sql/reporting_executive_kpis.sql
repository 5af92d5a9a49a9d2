WITH figures AS (
    SELECT count(record_hash) AS sales_line_count, count(DISTINCT transaction_id) AS transaction_count,
        count(DISTINCT basket_id) AS basket_count, count(DISTINCT customer_id) AS identified_customer_count,
        sum(quantity)::BIGINT AS units_sold, ifnull(sum(pre_discount_sales_eur), 0) AS gross_sales_eur,
        ifnull(sum(COLUMNS('^(discount_amount|net_sales)_eur$')), 0),
        ifnull(sum(net_sales_eur) FILTER (customer_id ISNULL), 0) AS walk_in_sales_eur,
        ifnull(sum(net_sales_eur) FILTER (membership_active), 0) AS member_sales_eur,
        ifnull(sum(net_sales_eur) FILTER (customer_id NOTNULL AND NOT membership_active), 0) AS registered_nonmember_sales_eur,
        ifnull(sum(net_sales_eur) FILTER (customer_id NOTNULL), 0) AS registered_customer_sales_eur,
        ifnull(sum(net_sales_eur) FILTER (is_promo_period), 0) AS promotion_sales_eur,
        ifnull(sum(net_sales_eur) FILTER (is_self_checkout), 0) AS self_checkout_sales_eur,
        round((sum(net_sales_eur) / count(DISTINCT basket_id))::DECIMAL(30, 10), 2) AS average_basket_value_eur,
        count(return_id) AS return_event_count, ifnull(sum(return_quantity), 0)::BIGINT AS returned_units,
        ifnull(sum(refund_amount_eur), 0) AS refund_amount_eur, min(order_date) AS first_day, max(order_date) AS last_day
    FROM trade_events
)
SELECT * EXCLUDE (first_day, last_day),
    round((100 * returned_units / units_sold)::DECIMAL(30, 10), 2) AS returned_unit_rate_pct,
    net_sales_eur - refund_amount_eur AS retained_sales_after_refunds_eur,
    first_day AS first_sales_date, last_day AS latest_sales_date
FROM figures

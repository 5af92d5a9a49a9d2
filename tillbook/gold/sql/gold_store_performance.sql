WITH trade AS (
    SELECT store_id, city AS store_city, size_class AS store_size_class, terminal_count,
        min(order_date) AS first_sales_date, max(order_date) AS last_sales_date,
        count(DISTINCT order_date) AS active_sales_days, count(basket_id) AS basket_count,
        ifnull(sum(total_units), 0)::BIGINT AS units_sold,
        ifnull(sum(COLUMNS('^(pre_discount_sales|discount_amount|net_sales)_eur$')), 0)
    FROM silver_dim_store LEFT JOIN gold_basket_analysis USING (store_id) GROUP BY ALL
), taken_back AS (
    SELECT store_id, count(return_id) AS return_event_count, count(DISTINCT original_basket_id) AS returned_basket_count,
        ifnull(sum(return_quantity), 0)::BIGINT AS returned_units, ifnull(sum(refund_amount_eur), 0) AS refund_amount_eur,
        round(avg(days_to_return)::DECIMAL(30, 10), 2) AS average_days_to_return
    FROM silver_dim_store LEFT JOIN silver_fact_returns USING (store_id) GROUP BY ALL
)
SELECT * EXCLUDE (pre_discount_sales_eur), net_sales_eur - refund_amount_eur AS retained_sales_after_refunds_eur,
    round((100 * discount_amount_eur / nullif(pre_discount_sales_eur, 0))::DECIMAL(30, 10), 2) AS discount_rate_pct,
    round((100 * refund_amount_eur / nullif(net_sales_eur, 0))::DECIMAL(30, 10), 2) AS refund_rate_pct,
    round((100 * returned_units / nullif(units_sold, 0))::DECIMAL(30, 10), 2) AS returned_unit_rate_pct,
    round((net_sales_eur / nullif(active_sales_days, 0))::DECIMAL(30, 8), 2) AS revenue_per_active_day_eur,
    round((net_sales_eur / terminal_count)::DECIMAL(30, 8), 2) AS revenue_per_terminal_eur,
    row_number() OVER (ORDER BY -net_sales_eur, store_id) AS revenue_rank,
    row_number() OVER (ORDER BY -basket_count, store_id) AS basket_rank
FROM trade JOIN taken_back USING (store_id)

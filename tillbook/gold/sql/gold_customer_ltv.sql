WITH valued AS (
    SELECT customer_id, min(order_date) AS first_purchase_date, max(order_date) AS last_purchase_date,
        count(basket_id) AS lifetime_baskets, ifnull(sum(net_sales_eur), 0) AS lifetime_sales_eur,
        ifnull(any_value(refunds), 0) AS refund_amount_eur,
        lifetime_sales_eur - refund_amount_eur AS retained_lifetime_value_eur
    FROM silver_dim_customer
    LEFT JOIN gold_basket_analysis USING (customer_id)
    LEFT JOIN (SELECT customer_id, sum(refund_amount_eur) AS refunds FROM silver_fact_returns GROUP BY ALL) USING (customer_id)
    GROUP BY customer_id
), ranked AS (
    SELECT *, (max(last_purchase_date) OVER () - last_purchase_date)::INTEGER AS recency_days,
        round((30 * lifetime_baskets / greatest(30, last_purchase_date - first_purchase_date))::DECIMAL(30, 10), 3)
            AS baskets_per_30_days,
        row_number() OVER best_first AS overall_ltv_rank, (100 * percent_rank() OVER best_first)::DECIMAL(30, 10) AS place
    FROM valued
    WINDOW best_first AS (ORDER BY -retained_lifetime_value_eur, -lifetime_sales_eur, customer_id)
)
SELECT * EXCLUDE (place), if(overall_ltv_rank > 1000, NULL, overall_ltv_rank) AS ltv_rank_top_1000,
    round(place, 4) AS ltv_percentile,
    if(lifetime_baskets = 0, 'No Purchase', ['Champion', 'High Value', 'Loyal', 'Developing', 'Low Activity'][
        1 + len([step FOR step IN [1, 10, 30, 60] IF place > step])]) AS customer_segment,
    if(lifetime_baskets = 0, 'Never Purchased',
        ['Active - 30 days', 'Warm - 31 to 90 days', 'Cooling - 91 to 180 days', 'At Risk - 181+ days'][
        1 + len([step FOR step IN [30, 90, 180] IF recency_days > step])]) AS recency_segment
FROM ranked

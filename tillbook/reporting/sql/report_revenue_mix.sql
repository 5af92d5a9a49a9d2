WITH selections AS (
    SELECT ifnull(customer_type, '(all)') AS customer_type, ifnull(is_promo_period::VARCHAR, '(all)') AS promo_period,
        ifnull(is_self_checkout::VARCHAR, '(all)') AS self_checkout, sum(net_sales_eur) AS revenue_eur,
        count(DISTINCT basket_id) AS baskets
    FROM silver_fact_sales sale
    GROUP BY CUBE (sale.customer_type, is_promo_period, is_self_checkout)
    HAVING count() > 0
)
SELECT *, sum(revenue_eur) FILTER (customer_type = 'Walk-in') OVER any_type AS walk_in_revenue_eur,
    sum(revenue_eur) FILTER (customer_type NOT IN ('Walk-in', '(all)')) OVER any_type AS registered_revenue_eur,
    sum(revenue_eur) FILTER (promo_period = 'true') OVER any_period AS promotion_revenue_eur,
    revenue_eur - ifnull(promotion_revenue_eur, 0) AS non_promotion_revenue_eur,
    sum(revenue_eur) FILTER (self_checkout = 'true') OVER any_till AS self_checkout_revenue_eur,
    max(baskets) FILTER (self_checkout = 'true') OVER any_till AS self_checkout_baskets,
    promotion_revenue_eur / nullif(revenue_eur, 0) AS promotion_revenue_share,
    self_checkout_baskets / baskets AS self_checkout_basket_share
FROM selections
WINDOW any_type AS (PARTITION BY promo_period, self_checkout), any_period AS (PARTITION BY customer_type, self_checkout),
    any_till AS (PARTITION BY customer_type, promo_period)

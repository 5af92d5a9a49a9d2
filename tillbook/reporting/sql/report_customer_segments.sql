SELECT ifnull(customer_segment, '(all)') AS customer_segment, ifnull(age_group, '(all)') AS age_group,
    ifnull(membership, '(all)') AS membership, count() AS customers,
    nullif(count() FILTER (lifetime_baskets > 0), 0) AS customers_with_purchases,
    nullif(count() FILTER (lifetime_baskets = 1), 0) AS one_time_customers,
    nullif(count() FILTER (lifetime_baskets > 1), 0) AS repeat_customers,
    sum(lifetime_sales_eur) AS lifetime_revenue_eur, sum(retained_lifetime_value_eur) AS retained_value_eur,
    repeat_customers / customers_with_purchases AS repeat_customer_rate,
    lifetime_revenue_eur / nullif(sum(lifetime_baskets), 0) AS average_customer_basket,
    avg(retained_lifetime_value_eur) FILTER (lifetime_baskets > 0) AS average_retained_ltv,
    avg(baskets_per_30_days) FILTER (lifetime_baskets > 0) AS average_baskets_per_30_days
FROM (
    SELECT *, CASE is_member WHEN true THEN 'member' WHEN false THEN 'non-member' ELSE 'unknown' END AS membership
    FROM gold_customer_ltv JOIN silver_dim_customer USING (customer_id)
) shopper
GROUP BY CUBE (shopper.customer_segment, shopper.age_group, shopper.membership)
HAVING count() > 0

SELECT date_role, period_level, ifnull(label, '(none)') AS period_label, count() AS customers,
    nullif(count() FILTER (lifetime_baskets > 0), 0) AS customers_with_purchases,
    nullif(count() FILTER (lifetime_baskets = 1), 0) AS one_time_customers,
    nullif(count() FILTER (lifetime_baskets > 1), 0) AS repeat_customers,
    sum(lifetime_sales_eur) AS lifetime_revenue_eur, sum(retained_lifetime_value_eur) AS retained_value_eur,
    repeat_customers / customers_with_purchases AS repeat_customer_rate,
    lifetime_revenue_eur / nullif(sum(lifetime_baskets), 0) AS average_customer_basket,
    avg(retained_lifetime_value_eur) FILTER (lifetime_baskets > 0) AS average_retained_ltv
FROM (
    SELECT *, unnest(['year', 'quarter', 'month', 'day']) AS period_level,
        unnest([strftime(day, '%Y'), strftime(day, '%Y-Q') || quarter(day), strftime(day, '%Y-%m'), day::VARCHAR]) AS label
    FROM (
        SELECT *, unnest(['first_purchase', 'last_purchase']) AS date_role,
            unnest([first_purchase_date, last_purchase_date]) AS day
        FROM gold_customer_ltv
    )
)
GROUP BY date_role, period_level, label

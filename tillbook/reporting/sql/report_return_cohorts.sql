WITH cohort_events AS (
    SELECT *, unnest(['year', 'quarter', 'month', 'day']) AS period_level,
        unnest([strftime(day, '%Y'), strftime(day, '%Y-Q') || quarter(day), strftime(day, '%Y-%m'), day::VARCHAR])
            AS period_label
    FROM (
        SELECT order_date AS day, '(all)' AS return_month, quantity FROM silver_fact_sales
        UNION ALL BY NAME
        SELECT original_order_date AS day, unnest(['(all)', strftime(return_date, '%Y-%m')]) AS return_month,
            return_quantity, refund_amount_eur
        FROM silver_fact_returns
    )
)
SELECT period_level, period_label, return_month, nullif(count(return_quantity), 0) AS return_events,
    sum(return_quantity)::BIGINT AS returned_units, sum(refund_amount_eur) AS refunds_eur,
    (sum(sum(quantity)) OVER (PARTITION BY period_level, period_label))::BIGINT AS cohort_units_sold,
    returned_units / cohort_units_sold AS cohort_return_rate
FROM cohort_events
GROUP BY period_level, period_label, return_month

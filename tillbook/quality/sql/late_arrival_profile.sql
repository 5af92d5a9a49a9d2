SELECT dataset_name, arrival_delay_days, arrival_delay_days > 0 AS is_late_arrival, count() AS row_count,
    sum(amount) AS amount_eur,
    (sum(if(arrival_delay_days > 0, count(), 0)) OVER fact)::BIGINT AS late_rows,
    max(arrival_delay_days) OVER fact AS maximum_delay_days
FROM (
    SELECT 'sales' AS dataset_name, arrival_delay_days, net_sales_eur AS amount FROM silver_fact_sales
    UNION ALL SELECT 'returns', arrival_delay_days, refund_amount_eur FROM silver_fact_returns
)
GROUP BY dataset_name, arrival_delay_days
WINDOW fact AS (PARTITION BY dataset_name)

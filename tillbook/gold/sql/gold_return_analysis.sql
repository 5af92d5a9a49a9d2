WITH reasons AS (
    SELECT product_id, reason_code, product_name, category, count(*) AS return_event_count,
        count(DISTINCT original_basket_id) AS returned_basket_count, count(DISTINCT customer_id) AS returning_customer_count,
        sum(return_quantity)::BIGINT AS returned_units, sum(refund_amount_eur) AS refund_amount_eur,
        round(avg(refund_amount_eur)::DECIMAL(30, 10), 2) AS average_refund_per_event_eur,
        round(avg(days_to_return)::DECIMAL(30, 10), 2) AS average_days_to_return,
        min(return_date) AS first_return_date, max(return_date) AS last_return_date
    FROM described_returns GROUP BY ALL
)
SELECT *,
    round((100 * return_event_count / sum(return_event_count) OVER product)::DECIMAL(30, 10), 2)
        AS product_return_event_share_pct,
    round((100 * returned_units / sum(returned_units) OVER product)::DECIMAL(30, 10), 2) AS product_returned_unit_share_pct,
    round((100 * refund_amount_eur / nullif(sum(refund_amount_eur) OVER product, 0))::DECIMAL(30, 10), 2)
        AS product_refund_share_pct,
    round((100 * return_event_count / sum(return_event_count) OVER ())::DECIMAL(30, 10), 4) AS all_return_event_share_pct,
    round((100 * refund_amount_eur / nullif(sum(refund_amount_eur) OVER (), 0))::DECIMAL(30, 10), 4) AS all_refund_share_pct,
    (row_number() OVER (product ORDER BY -return_event_count, reason_code NULLS FIRST))::INTEGER AS reason_rank_within_product
FROM reasons
WINDOW product AS (PARTITION BY product_id)

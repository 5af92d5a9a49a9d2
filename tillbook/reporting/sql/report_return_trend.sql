SELECT period_level, period_label, nullif(count(return_id), 0) AS return_events,
    sum(return_quantity)::BIGINT AS returned_units, sum(refund_amount_eur) AS refunds_eur,
    sum(quantity)::BIGINT AS units_sold, returned_units / units_sold AS unit_return_rate
FROM (
    SELECT *, unnest(['year', 'quarter', 'month', 'day']) AS period_level,
        unnest([year_month[:4], year_month[:4] || '-Q' || quarter(event_date), year_month, event_date::VARCHAR]) AS period_label
    FROM trade_events
)
GROUP BY period_level, period_label

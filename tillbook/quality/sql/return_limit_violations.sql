SELECT count() AS trusted_returns, ifnull(sum(return_quantity), 0)::BIGINT AS returned_units,
    ifnull(sum(refund_amount_eur), 0) AS refund_amount_eur,
    count() FILTER (sold_quantity < cumulative_return_quantity) AS quantity_violations,
    count() FILTER (original_net_sales_eur + 0.02 < cumulative_refund_amount_eur) AS refund_violations
FROM silver_fact_returns

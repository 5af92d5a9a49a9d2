SELECT product_id, count() AS reasons, sum(product_return_event_share_pct) AS event_share_pct,
    sum(product_refund_share_pct) AS refund_share_pct,
    event_share_pct BETWEEN 99.9 AND 100.1 AND ifnull(refund_share_pct BETWEEN 99.9 AND 100.1, true) AS adds_up
FROM gold_return_analysis
GROUP BY product_id

SELECT record_hash,
    CASE WHEN max(distinct_payload_count) > 1 THEN 'CONFLICT' WHEN count() > 1 THEN 'RETRIED' ELSE 'SINGLE' END AS line_status,
    count() AS copies, min(ingestion_date) AS first_ingestion_date, max(ingestion_date) AS last_ingestion_date,
    unnest(any_value(struct_pack(basket_id, product_id, order_date, order_status, quantity, net_revenue_eur))
        FILTER (distinct_payload_count = 1))
FROM line_copies
GROUP BY record_hash

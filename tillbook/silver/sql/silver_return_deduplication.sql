SELECT return_id, original_basket_id, product_id, return_timestamp, return_quantity, refund_amount_eur, ingestion_date,
    source_file, source_row_count, distinct_payload_count,
    if(distinct_payload_count = 1, copy_number, NULL)::INTEGER AS retry_rank,
    CASE WHEN retry_rank = 1 THEN 'KEPT' WHEN retry_rank > 1 THEN 'EXACT_RETURN_RETRY'
        ELSE 'RETURN_ID_REUSED_WITH_DIFFERENT_PAYLOAD' END AS route
FROM return_copies

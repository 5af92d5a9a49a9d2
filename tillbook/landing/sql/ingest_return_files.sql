SELECT fields[1] AS return_id, fields[2] AS original_transaction_id, fields[3] AS original_basket_id,
    fields[4] AS return_date, fields[5] AS return_time, fields[6] AS store_id, fields[7] AS customer_id,
    fields[8] AS product_id, fields[9] AS original_quantity, fields[10] AS return_quantity,
    fields[11] AS original_unit_price_eur, fields[12] AS original_discount_pct, fields[13] AS net_unit_price_eur,
    fields[14] AS refund_amount_eur, fields[15] AS reason_code, fields[16] AS cashier_id, fields[17] AS ingestion_date,
    if(len(fields) = 17, NULL, line_text) AS rescued_data, source_file, source_file_size
FROM staged_records
WHERE feed = 'returns'

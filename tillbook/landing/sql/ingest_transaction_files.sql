SELECT fields[1] AS transaction_id, fields[2] AS basket_id, fields[3] AS batch_id, fields[4] AS source_system,
    fields[5] AS record_hash, fields[6] AS order_date, fields[7] AS order_time, fields[8] AS ingestion_date,
    fields[9] AS sales_channel, fields[10] AS order_status, fields[11] AS store_id, fields[12] AS customer_id,
    fields[13] AS membership_active, fields[14] AS loyalty_points_earned, fields[15] AS coupon_applied,
    fields[16] AS coupon_code, fields[17] AS product_id, fields[18] AS is_private_label, fields[19] AS brand,
    fields[20] AS quantity, fields[21] AS unit_price_eur, fields[22] AS discount_pct, fields[23] AS transaction_currency,
    fields[24] AS net_revenue_eur, fields[25] AS payment_type, fields[26] AS pos_terminal_id, fields[27] AS terminal_type,
    fields[28] AS is_self_checkout, fields[29] AS cashier_id, fields[30] AS promo_week_id, fields[31] AS is_promo_period,
    fields[32] AS data_quality_flag, if(len(fields) = 32, NULL, line_text) AS rescued_data, source_file, source_file_size
FROM staged_records
WHERE feed = 'transactions'

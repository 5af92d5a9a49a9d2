SELECT record_hash, transaction_id, basket_id, order_date, order_timestamp,
    (ingestion_date - order_date)::INTEGER AS arrival_delay_days, arrival_delay_days > 0 AS is_late_arrival,
    store_sk, store_id, sha256(store_id || '||' || pos_terminal_id) AS terminal_sk, pos_terminal_id, customer_sk, customer_id,
    if(customer_id ISNULL, 'Walk-in', if(membership_active, 'Loyalty Member', 'Registered Non-member')) AS customer_type,
    product_sk, product_id, price_version_sk, quantity, effective_price_eur AS effective_list_price_eur,
    unit_price_eur, discount_pct,
    (unit_price_eur * quantity)::DECIMAL(18, 2) AS pre_discount_sales_eur,
    (pre_discount_sales_eur - net_revenue_eur)::DECIMAL(18, 2) AS discount_amount_eur,
    net_revenue_eur::DECIMAL(18, 2) AS net_sales_eur,
    round((net_revenue_eur / (1 + vat_rate))::DECIMAL(30, 10), 2)::DECIMAL(18, 2) AS net_sales_ex_vat_eur,
    (net_revenue_eur - net_sales_ex_vat_eur)::DECIMAL(18, 2) AS vat_amount_eur, vat_rate,
    (effective_price_eur * quantity)::DECIMAL(18, 2) AS effective_list_amount_eur,
    (unit_price_eur - effective_price_eur)::DECIMAL(10, 2) AS unit_price_variance_eur,
    payment_type, membership_active, coupon_applied, is_private_label, is_self_checkout, is_promo_period, is_promo_price,
    concat_ws('|', nullif(warning_codes, ''), if(is_late_arrival, 'INFO:LATE_ARRIVAL', NULL),
        if(age_quality_status = 'INVALID', 'INFO:CUSTOMER_AGE_NOT_VALID', NULL)) AS warning_codes
FROM checked_lines
WHERE order_status = 'Completed' AND len(reasons) = 0

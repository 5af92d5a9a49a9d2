-- Every till line with its errors and warnings.
SELECT *,
    concat_ws('|',
        if(rescued_data NOTNULL, 'ERR:RESCUED_DATA', NULL),
        if(transaction_id > '', NULL, 'ERR:MISSING_TRANSACTION_ID'),
        if(basket_id > '', NULL, 'ERR:MISSING_BASKET_ID'),
        if(batch_id > '', NULL, 'ERR:MISSING_BATCH_ID'),
        if(NOT regexp_full_match(source_system, 'SAP_POS|LEGACY_POS_CSV'), 'ERR:INVALID_SOURCE_SYSTEM', NULL),
        if(regexp_full_match(record_hash, '[0-9a-f]{32}'), NULL, 'ERR:INVALID_RECORD_HASH'),
        if(order_date ISNULL, 'ERR:INVALID_ORDER_DATE', NULL),
        if(order_timestamp ISNULL, 'ERR:INVALID_ORDER_TIME', NULL),
        if(ingestion_date ISNULL, 'ERR:INVALID_INGESTION_DATE', NULL),
        if(sales_channel != 'IN_STORE', 'ERR:INVALID_SALES_CHANNEL', NULL),
        if(NOT regexp_full_match(order_status, 'Completed|Voided'), 'ERR:INVALID_ORDER_STATUS', NULL),
        if(store_id > '', NULL, 'ERR:MISSING_STORE_ID'),
        if(membership_active ISNULL, 'ERR:INVALID_MEMBERSHIP_FLAG', NULL),
        if(coupon_applied ISNULL, 'ERR:INVALID_COUPON_FLAG', NULL),
        if(product_id > '', NULL, 'ERR:MISSING_PRODUCT_ID'),
        if(is_private_label ISNULL, 'ERR:INVALID_PRIVATE_LABEL_FLAG', NULL),
        if(brand > '', NULL, 'ERR:MISSING_BRAND'),
        if(quantity ISNULL, 'ERR:INVALID_QUANTITY', NULL),
        if(unit_price_eur ISNULL, 'ERR:INVALID_UNIT_PRICE', NULL),
        if(discount_pct ISNULL, 'ERR:INVALID_DISCOUNT', NULL),
        if(transaction_currency != 'EUR', 'ERR:INVALID_CURRENCY', NULL),
        if(net_revenue_eur ISNULL, 'ERR:INVALID_NET_REVENUE', NULL),
        if(NOT regexp_full_match(payment_type, 'Card|Cash|Apple_Pay|Google_Pay|Voucher|Gift_Card'), 'ERR:INVALID_PAYMENT_TYPE', NULL),
        if(pos_terminal_id > '', NULL, 'ERR:MISSING_TERMINAL_ID'),
        if(NOT regexp_full_match(terminal_type, 'CASHIER|SELF_CHECKOUT'), 'ERR:INVALID_TERMINAL_TYPE', NULL),
        if(is_self_checkout ISNULL, 'ERR:INVALID_SELF_CHECKOUT_FLAG', NULL),
        if(regexp_full_match(promo_week_id, 'PW\d{4}-\d\d'), NULL, 'ERR:INVALID_PROMO_WEEK_ID'),
        if(is_promo_period ISNULL, 'ERR:INVALID_PROMO_PERIOD_FLAG', NULL),
        if(data_quality_flag NOT IN ('', 'MISSING'), NULL, 'ERR:MISSING_SOURCE_DQ_FLAG'),
        if('|' || data_quality_flag LIKE '%|ERR:%', 'ERR:SOURCE_FLAGGED_ROW', NULL)
    ) AS quarantine_reasons,
    concat_ws('|',
        if('|' || data_quality_flag LIKE '%|WARN:%', data_quality_flag, NULL),
        if('|' || data_quality_flag LIKE '%|INFO:%', data_quality_flag, NULL),
        if(unit_price_eur < 0, 'WARN:NEGATIVE_UNIT_PRICE', NULL),
        if(quantity = 0 AND order_status = 'Completed', 'WARN:ZERO_QUANTITY_COMPLETED', NULL),
        if(quantity < 0, 'WARN:NEGATIVE_QUANTITY', NULL),
        if(discount_pct NOT BETWEEN 0 AND 100, 'WARN:DISCOUNT_OUT_OF_RANGE', NULL),
        if(net_revenue_eur < 0, 'WARN:NEGATIVE_NET_REVENUE', NULL),
        if(is_miscalculated AND discount_pct BETWEEN 0 AND 100 AND order_status = 'Completed',
            'WARN:REVENUE_CALCULATION_MISMATCH', NULL),
        if(order_status = 'Voided' AND NOT (quantity = 0 AND net_revenue_eur = 0), 'WARN:VOID_VALUE_MISMATCH', NULL),
        if(ingestion_date > order_date, 'INFO:LATE_ARRIVAL', NULL),
        if(membership_active AND customer_id ISNULL, 'WARN:WALK_IN_MARKED_MEMBER', NULL),
        if(loyalty_points_earned != 0 AND NOT membership_active, 'WARN:POINTS_FOR_NON_MEMBER', NULL),
        if(coupon_applied AND coupon_code ISNULL, 'WARN:COUPON_CODE_MISSING', NULL),
        if(NOT coupon_applied AND coupon_code NOTNULL, 'WARN:UNEXPECTED_COUPON_CODE', NULL),
        if((terminal_type = 'SELF_CHECKOUT') != is_self_checkout, 'WARN:TERMINAL_FLAG_MISMATCH', NULL),
        if(is_self_checkout AND cashier_id NOTNULL, 'WARN:CASHIER_ON_SELF_CHECKOUT', NULL),
        if(NOT is_self_checkout AND cashier_id ISNULL, 'WARN:MISSING_CASHIER_ID', NULL),
        if(isodow(order_date) = 7, 'WARN:SUNDAY_TRANSACTION', NULL)
    ) AS warning_codes
FROM (
    SELECT *,
        abs(net_revenue_eur - round(unit_price_eur::DECIMAL(38, 2) * quantity * (100 - discount_pct) * 0.01, 2)) > 0.02
            AS is_miscalculated
    FROM typed_transactions
)

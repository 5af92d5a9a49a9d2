-- Every delivered till line with its typed values.
WITH trimmed AS (
    SELECT trim(COLUMNS(* EXCLUDE (rescued_data, source_file)), ' '), rescued_data, source_file FROM pos_transactions
)
SELECT *, CASE WHEN regexp_full_match(order_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN order_date + order_time::TIME END AS order_timestamp
FROM (
    SELECT transaction_id, basket_id, batch_id, source_system, lower(record_hash) AS record_hash, order_time,
        sales_channel, order_status, store_id, product_id, brand, transaction_currency, payment_type,
        pos_terminal_id, terminal_type, promo_week_id, data_quality_flag, rescued_data, source_file,
        nullif(COLUMNS('customer_id|coupon_code|cashier_id'), ''),
        TRY_CAST(regexp_extract(COLUMNS('_date$'), '^\d{4}-\d\d-\d\d$') AS DATE),
        TRY_CAST(regexp_extract(COLUMNS('^is_|_active$|_applied$'), '(?i)^(true|false|1|0)$') AS BOOLEAN),
        TRY_CAST(regexp_extract(COLUMNS('quantity|loyalty_points_earned'), '^[+-]?\d+$') AS INTEGER),
        TRY_CAST(regexp_extract(unit_price_eur, '^[+-]?[\d.]+$') AS DECIMAL(10, 2)) AS unit_price_eur,
        TRY_CAST(regexp_extract(discount_pct, '^[+-]?[\d.]+$') AS DECIMAL(5, 2)) AS discount_pct,
        TRY_CAST(regexp_extract(net_revenue_eur, '^[+-]?[\d.]+$') AS DECIMAL(14, 2)) AS net_revenue_eur
    FROM trimmed
)

-- Every delivered return with its typed values.
WITH trimmed AS (
    SELECT trim(COLUMNS(* EXCLUDE (rescued_data, source_file)), ' '), rescued_data, source_file FROM pos_returns
)
SELECT *, CASE WHEN regexp_full_match(return_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN return_date + return_time::TIME END AS return_timestamp
FROM (
    SELECT return_id, original_transaction_id, original_basket_id, return_time, store_id, product_id, reason_code,
        rescued_data, source_file,
        nullif(COLUMNS('customer_id|cashier_id'), ''),
        TRY_CAST(regexp_extract(COLUMNS('_date$'), '^\d{4}-\d\d-\d\d$') AS DATE),
        TRY_CAST(regexp_extract(COLUMNS('_quantity$'), '^[+-]?\d+$') AS INTEGER),
        TRY_CAST(regexp_extract(COLUMNS('_unit_price_eur$'), '^[+-]?[\d.]+$') AS DECIMAL(10, 2)),
        TRY_CAST(regexp_extract(trimmed.net_unit_price_eur, '^[+-]?[\d.]+$') AS DECIMAL(12, 4)) AS exact_unit_price,
        TRY_CAST(regexp_extract(original_discount_pct, '^[+-]?[\d.]+$') AS DECIMAL(5, 2)) AS original_discount_pct,
        TRY_CAST(regexp_extract(refund_amount_eur, '^[+-]?[\d.]+$') AS DECIMAL(14, 2)) AS refund_amount_eur
    FROM trimmed
)

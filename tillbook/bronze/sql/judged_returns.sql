-- Every return with its errors and warnings.
SELECT *,
    concat_ws('|',
        if(rescued_data NOTNULL, 'ERR:RESCUED_DATA', NULL),
        if(return_id > '', NULL, 'ERR:MISSING_RETURN_ID'),
        if(original_transaction_id > '', NULL, 'ERR:MISSING_ORIGINAL_TRANSACTION_ID'),
        if(original_basket_id > '', NULL, 'ERR:MISSING_ORIGINAL_BASKET_ID'),
        if(return_date ISNULL, 'ERR:INVALID_RETURN_DATE', NULL),
        if(return_timestamp ISNULL, 'ERR:INVALID_RETURN_TIME', NULL),
        if(store_id > '', NULL, 'ERR:MISSING_STORE_ID'),
        if(product_id > '', NULL, 'ERR:MISSING_PRODUCT_ID'),
        if(original_quantity ISNULL, 'ERR:INVALID_ORIGINAL_QUANTITY', NULL),
        if(return_quantity ISNULL, 'ERR:INVALID_RETURN_QUANTITY', NULL),
        if(original_unit_price_eur ISNULL, 'ERR:INVALID_ORIGINAL_UNIT_PRICE', NULL),
        if(original_discount_pct ISNULL, 'ERR:INVALID_ORIGINAL_DISCOUNT', NULL),
        if(net_unit_price_eur ISNULL, 'ERR:INVALID_NET_UNIT_PRICE', NULL),
        if(refund_amount_eur ISNULL, 'ERR:INVALID_REFUND_AMOUNT', NULL),
        if(NOT regexp_full_match(reason_code, 'Changed_Mind|Damaged|Wrong_Item|Defective|Expired'), 'ERR:INVALID_RETURN_REASON', NULL),
        if(ingestion_date ISNULL, 'ERR:INVALID_INGESTION_DATE', NULL)
    ) AS quarantine_reasons,
    concat_ws('|',
        if(original_quantity < 1, 'WARN:NON_POSITIVE_ORIGINAL_QUANTITY', NULL),
        if(return_quantity < 1, 'WARN:NON_POSITIVE_RETURN_QUANTITY', NULL),
        if(return_quantity > original_quantity, 'WARN:RETURN_EXCEEDS_ORIGINAL_LINE', NULL),
        if(original_unit_price_eur < 0 OR net_unit_price_eur < 0, 'WARN:NEGATIVE_RETURN_PRICE', NULL),
        if(original_discount_pct NOT BETWEEN 0 AND 100, 'WARN:RETURN_DISCOUNT_OUT_OF_RANGE', NULL),
        if(refund_amount_eur < 0, 'WARN:NEGATIVE_REFUND', NULL),
        if(abs(net_unit_price_eur::DECIMAL(38, 2) * return_quantity - refund_amount_eur) > 0.02,
            'WARN:REFUND_CALCULATION_MISMATCH', NULL),
        if(ingestion_date > return_date, 'INFO:LATE_ARRIVAL', NULL),
        if(isodow(return_date) = 7, 'WARN:SUNDAY_RETURN', NULL)
    ) AS warning_codes
FROM typed_returns

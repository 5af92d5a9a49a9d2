-- Every kept return with its sale, its own faults, and its running totals among the faultless returns.
WITH linked AS (
    SELECT back.* REPLACE (refund_amount_eur::DECIMAL(18, 2) AS refund_amount_eur),
        sale.store_sk, sale.product_sk, sale.customer_sk, sale.order_date AS sale_order_date,
        sale.quantity::BIGINT AS sold_quantity, sale.net_sales_eur AS original_net_sales_eur,
        round((sale.net_sales_eur / sale.quantity)::DECIMAL(30, 10), 4)::DECIMAL(18, 4) AS sale_net_unit_price_eur,
        concat_ws('|',
            if(sale.record_hash ISNULL, 'ORIGINAL_TRUSTED_SALE_NOT_FOUND', NULL),
            if(sale.transaction_id != original_transaction_id, 'ORIGINAL_TRANSACTION_ID_MISMATCH', NULL),
            if(sale.store_id != back.store_id, 'RETURN_STORE_MISMATCH', NULL),
            if(sale.record_hash NOTNULL AND sale.customer_id IS DISTINCT FROM back.customer_id, 'RETURN_CUSTOMER_MISMATCH', NULL),
            if(return_date < sale.order_date, 'RETURN_BEFORE_SALE', NULL),
            if(return_date > sale.order_date + 30, 'RETURN_WINDOW_EXCEEDED', NULL),
            if(isodow(return_date) = 7, 'SUNDAY_RETURN', NULL),
            if(cashier_id ISNULL, 'MISSING_RETURN_CASHIER', NULL),
            if(return_quantity < 1, 'NON_POSITIVE_RETURN_QUANTITY', NULL),
            if(sale.quantity != original_quantity, 'SOURCE_ORIGINAL_QUANTITY_MISMATCH', NULL),
            if(abs(sale.unit_price_eur - original_unit_price_eur) > 0.02, 'SOURCE_ORIGINAL_UNIT_PRICE_MISMATCH', NULL),
            if(abs(sale.discount_pct - original_discount_pct) > 0.05, 'SOURCE_ORIGINAL_DISCOUNT_MISMATCH', NULL),
            if(abs(sale_net_unit_price_eur - net_unit_price_eur) > 0.02, 'NET_UNIT_PRICE_MISMATCH', NULL),
            if(abs(net_unit_price_eur::DECIMAL(38, 2) * return_quantity - back.refund_amount_eur) > 0.02,
                'REFUND_CALCULATION_MISMATCH', NULL)
        ) AS base_review_reasons
    FROM return_copies back
    LEFT JOIN silver_fact_sales sale ON sale.basket_id = original_basket_id AND sale.product_id = back.product_id
    WHERE distinct_payload_count = 1 AND copy_number = 1
), totalled AS (
    SELECT *, (sum(return_quantity) OVER so_far)::BIGINT AS cumulative_return_quantity,
        (sum(refund_amount_eur) OVER so_far)::DECIMAL(18, 2) AS cumulative_refund_amount_eur
    FROM linked WHERE base_review_reasons = ''
    WINDOW so_far AS (PARTITION BY original_basket_id, product_id ORDER BY return_timestamp, return_id)
    UNION ALL BY NAME
    SELECT * FROM linked WHERE base_review_reasons != ''
)
SELECT *,
    concat_ws('|',
        nullif(base_review_reasons, ''),
        if(cumulative_return_quantity > sold_quantity, 'CUMULATIVE_RETURN_QUANTITY_EXCEEDS_SALE', NULL),
        if(cumulative_refund_amount_eur - 0.02 > original_net_sales_eur, 'CUMULATIVE_REFUND_EXCEEDS_AMOUNT_PAID', NULL)
    ) AS review_reasons
FROM totalled

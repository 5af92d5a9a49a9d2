-- Every deduplicated line with its master data and all that would speak against it as a sale.
SELECT line.*, store.store_sk, shopper.customer_sk, shopper.age_quality_status, product.product_sk,
    price.price_version_sk, price.effective_price_eur, price.vat_rate, price.is_promo_price,
    [reason FOR reason IN [
        if(transaction_conflict.review_reason NOTNULL, 'TRANSACTION_ID_CONTEXT_CONFLICT', NULL),
        if(basket_conflict.review_reason NOTNULL, 'BASKET_ID_CONTEXT_CONFLICT', NULL),
        if(repeated.review_reason NOTNULL, 'DUPLICATE_PRODUCT_LINE_WITHIN_BASKET', NULL),
        if(store.store_sk ISNULL, 'STORE_NOT_IN_TRUSTED_DIMENSION', NULL),
        if(store.source_system != line.source_system, 'STORE_SOURCE_SYSTEM_MISMATCH', NULL),
        if(line.customer_id NOTNULL AND shopper.customer_sk ISNULL, 'CUSTOMER_NOT_IN_TRUSTED_DIMENSION', NULL),
        if(membership_active AND line.customer_id ISNULL, 'WALK_IN_MARKED_AS_MEMBER', NULL),
        if(membership_active AND NOT shopper.is_member, 'ACTIVE_MEMBER_NOT_MEMBER_IN_MASTER', NULL),
        if(product.product_sk ISNULL, 'PRODUCT_NOT_IN_TRUSTED_DIMENSION', NULL),
        if(product.default_brand != if(brand ILIKE 'bulk', 'Own-Basic', brand), 'TRANSACTION_BRAND_MISMATCH', NULL),
        if(tills.stores ISNULL, 'TERMINAL_NOT_IN_TRUSTED_DIMENSION', NULL),
        if(tills.stores != [line.store_id], 'TERMINAL_STORE_MISMATCH', NULL),
        if(terminal_type NOTNULL AND tills.kinds != [terminal_type], 'TERMINAL_TYPE_MISMATCH', NULL),
        if(tills.flags != [is_self_checkout], 'SELF_CHECKOUT_FLAG_MISMATCH', NULL),
        if(isodow(order_date) = 7, 'SUNDAY_SALE', NULL),
        if(quantity < 1, 'NON_POSITIVE_COMPLETED_QUANTITY', NULL),
        if(unit_price_eur <= 0, 'NON_POSITIVE_UNIT_PRICE', NULL),
        if(discount_pct NOT BETWEEN 0 AND 100, 'DISCOUNT_OUT_OF_RANGE', NULL),
        if(net_revenue_eur < 0, 'NEGATIVE_NET_REVENUE', NULL),
        if(abs(round(unit_price_eur::DECIMAL(38, 2) * quantity * (100 - discount_pct) * 0.01, 2) - net_revenue_eur) > 0.02,
            'REVENUE_CALCULATION_MISMATCH', NULL),
        if(price.price_version_sk ISNULL, 'NO_EFFECTIVE_SCD2_PRICE', NULL),
        if(abs(price.effective_price_eur - unit_price_eur) > 0.02, 'UNIT_PRICE_DOES_NOT_MATCH_SCD2', NULL)
    ] IF reason NOTNULL] AS reasons
FROM silver_transactions_deduplicated line
LEFT JOIN silver_transaction_conflicts transaction_conflict USING (transaction_id)
LEFT JOIN silver_basket_conflicts basket_conflict USING (basket_id)
LEFT JOIN silver_repeated_products repeated USING (basket_id, product_id)
LEFT JOIN silver_dim_store store USING (store_id)
LEFT JOIN silver_dim_customer shopper USING (customer_id)
LEFT JOIN silver_dim_product product USING (product_id)
LEFT JOIN (
    SELECT terminal_id AS pos_terminal_id, list(DISTINCT store_id) AS stores, list(DISTINCT terminal_type) AS kinds,
        list(DISTINCT is_self_checkout) AS flags
    FROM silver_dim_terminal GROUP BY ALL
) tills USING (pos_terminal_id)
LEFT JOIN silver_dim_price price
    ON price.product_id = line.product_id AND order_date BETWEEN effective_from AND effective_to

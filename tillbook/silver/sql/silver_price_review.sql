SELECT price_version_sk, product_id, effective_from, effective_to, effective_price_eur, is_promo_price,
    concat_ws('|',
        if(exact_duplicate_count > 1, 'EXACT_DUPLICATE_SCD2_ROW', NULL),
        if(shares_a_day, 'OVERLAPPING_SCD2_INTERVAL', NULL),
        if(has_gap_before, 'SCD2_GAP_BEFORE_INTERVAL', NULL),
        if(product_sk ISNULL, 'PRODUCT_NOT_IN_CURRENT_MASTER', NULL),
        if(product_name != catalogue.product_name, 'PRODUCT_NAME_MISMATCH', NULL),
        if(category != catalogue.category, 'CATEGORY_MISMATCH', NULL),
        if(subcategory != catalogue.subcategory, 'SUBCATEGORY_MISMATCH', NULL),
        if(default_brand != catalogue.default_brand, 'BRAND_MISMATCH', NULL),
        if(unit != catalogue.unit, 'UNIT_MISMATCH', NULL),
        if(vat_rate != catalogue.vat_rate, 'VAT_RATE_MISMATCH', NULL)
    ) AS review_reasons
FROM price_versions
WHERE review_reasons != ''

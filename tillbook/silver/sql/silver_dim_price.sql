SELECT product_id, effective_from, effective_to, price_version_sk, product_sk, effective_price_eur, is_promo_price,
    vat_rate, has_gap_before, exact_duplicate_count
FROM price_versions
WHERE NOT shares_a_day AND vat_rate = catalogue.vat_rate
    AND [product_name, category, subcategory, default_brand, unit]
        = [catalogue.product_name, catalogue.category, catalogue.subcategory, catalogue.default_brand, catalogue.unit]

SELECT product_id, sha256(product_id) AS product_sk, product_name, category, subcategory, default_brand,
    is_private_label_eligible, price_min_eur, price_max_eur, round(middle, 2)::DECIMAL(10, 2) AS catalogue_mid_price_eur,
    if(middle < 5, 'Budget', if(middle < 20, 'Standard', 'Premium')) AS price_band,
    unit, seasonal_months, vat_rate, copies AS source_row_count
FROM (SELECT *, 0.5 * (price_min_eur + price_max_eur) AS middle FROM product_profiles)
WHERE profiles = 1

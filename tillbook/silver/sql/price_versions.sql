-- Every distinct accepted price row, compared with each other version of its product and with the catalogue.
WITH versions AS (
    SELECT *, sha256(concat_ws('||', product_id, effective_from, effective_to, effective_price_eur, is_promo_price,
        product_name, category, subcategory, default_brand, unit, vat_rate)) AS price_version_sk
    FROM (
        SELECT * REPLACE (if(default_brand ILIKE 'bulk', 'Own-Basic', default_brand) AS default_brand),
            count(*) AS exact_duplicate_count
        FROM bronze_price_history WHERE is_accepted GROUP BY ALL
    )
)
SELECT own.*, catalogue.product_sk, catalogue,
    EXISTS (
        FROM versions other
        WHERE other.product_id = own.product_id AND other.price_version_sk != own.price_version_sk
            AND greatest(own.effective_from, other.effective_from) <= least(own.effective_to, other.effective_to)
    ) AS shares_a_day,
    coalesce(own.effective_from - lag(own.effective_to) OVER history > 1, false) AS has_gap_before
FROM versions own LEFT JOIN silver_dim_product catalogue USING (product_id)
WINDOW history AS (PARTITION BY own.product_id ORDER BY own.effective_from, own.effective_to, own.price_version_sk)

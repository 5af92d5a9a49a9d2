-- One row per distinct profile of each accepted product.
SELECT *, count(*) OVER (PARTITION BY product_id) AS profiles
FROM (
    SELECT * REPLACE (if(default_brand ILIKE 'bulk', 'Own-Basic', default_brand) AS default_brand), count(*) AS copies
    FROM bronze_products WHERE is_accepted GROUP BY ALL
)

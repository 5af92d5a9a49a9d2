WITH intervals AS (
    SELECT *, effective_from - lag(effective_to) OVER (PARTITION BY product_id ORDER BY effective_from, effective_to) AS step
    FROM bronze_price_history WHERE effective_from NOTNULL AND effective_to NOTNULL
)
SELECT product_id, bool_or(listed) NOTNULL AS in_catalogue, count(effective_from) AS interval_count,
    count() FILTER (step > 1) AS gap_count, count() FILTER (step < 1) AS overlap_count,
    min(effective_from) AS first_from, last(effective_to ORDER BY effective_from, effective_to) AS last_to,
    count() FILTER (is_promo_price AND effective_to - effective_from >= 7) AS long_promo_count,
    ifnull(first_from = DATE '2024-07-01' AND last_to = DATE '2025-12-31', false)
        AND gap_count + overlap_count + long_promo_count = 0 AS passed
FROM intervals FULL JOIN (SELECT DISTINCT product_id, true AS listed FROM bronze_products) USING (product_id)
WHERE product_id > ''
GROUP BY product_id

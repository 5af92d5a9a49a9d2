-- The stores and products that have several profiles; the hashes of these are left open.
SELECT 'CONFLICTING_STORE_PROFILE' AS review_reason, store_id AS business_key,
    sum(copies)::BIGINT AS source_row_count, count(*) AS distinct_profile_count
FROM store_profiles WHERE profiles > 1 GROUP BY ALL
UNION ALL
SELECT 'CONFLICTING_PRODUCT_PROFILE', product_id, sum(copies)::BIGINT, count(*)
FROM product_profiles WHERE profiles > 1 GROUP BY ALL

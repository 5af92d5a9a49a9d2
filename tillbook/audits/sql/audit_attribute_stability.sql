SELECT attribute_name, business_key, list_sort(list(DISTINCT observed)) AS observed_values,
    store.source_system AS master_value, count() AS line_count
FROM (
    SELECT unnest(['brand', 'is_private_label', 'source_system']) AS attribute_name,
        unnest([product_id, product_id, store_id]) AS business_key,
        unnest([brand, is_private_label::VARCHAR, source_system]) AS observed
    FROM typed_transactions
)
LEFT JOIN silver_dim_store store ON attribute_name = 'source_system' AND business_key = store_id
WHERE business_key > '' AND observed > ''
GROUP BY ALL
HAVING count(DISTINCT observed) > 1 OR bool_or(observed != store.source_system)

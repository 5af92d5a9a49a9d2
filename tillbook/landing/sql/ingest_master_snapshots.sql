SELECT dataset_name, nullif(fields[1], '') AS business_key, [nullif(field, '') FOR field IN fields] AS field_values,
    false AS is_rescued
FROM (
    SELECT 'store_master', list_value(*COLUMNS(*)) FROM store_master
    UNION ALL SELECT 'customer_master', list_value(*COLUMNS(*)) FROM customer_master
    UNION ALL SELECT 'product_master', list_value(*COLUMNS(*)) FROM product_master
    UNION ALL SELECT 'price_history', list_value(*COLUMNS(*)) FROM price_history
) snapshots(dataset_name, fields)

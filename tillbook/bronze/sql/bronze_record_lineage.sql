WITH originals AS (
    SELECT 'pos_transactions' AS dataset_name, source_file, [transaction_id, basket_id, lower(record_hash)] AS ids,
        json_merge_patch('{}', to_json(struct_pack(*COLUMNS(* EXCLUDE (rescued_data, source_file))))) AS original
    FROM pos_transactions
    UNION ALL
    SELECT 'pos_returns', source_file, [return_id, original_basket_id, product_id],
        json_merge_patch('{}', to_json(struct_pack(*COLUMNS(* EXCLUDE (rescued_data, source_file)))))
    FROM pos_returns
)
SELECT dataset_name, source_file,
    sha256(array_to_string([coalesce(trim(id, ' '), '') FOR id IN ids] || [source_file, original::VARCHAR], '||'))
        AS fingerprint,
    original::VARCHAR AS raw_record_json
FROM originals

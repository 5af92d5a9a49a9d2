SELECT store_id, terminal_id, sha256(store_id || '||' || terminal_id) AS terminal_sk, store_sk,
    observed_terminal_types[1] AS terminal_type, observed_self_checkout_flags[1] AS is_self_checkout,
    till.source_system
FROM terminal_claims till JOIN silver_dim_store USING (store_id)
WHERE review_reasons = ''

SELECT check_name,
    if(check_name IN ('source_scd2_overlap_rows', 'trusted_sales_revenue_nonzero'), 'WARNING', 'CRITICAL') AS severity,
    (check_name = 'trusted_sales_revenue_nonzero')::DECIMAL(20, 4) AS expected_value,
    measured::DECIMAL(20, 4) AS actual_value, if(actual_value = expected_value, 'PASSED', 'FAILED') AS status
FROM (VALUES
    ('transaction_routing_reconciliation', (SELECT reconciliation_difference FROM silver_transaction_reconciliation)),
    ('return_routing_reconciliation', (SELECT reconciliation_difference FROM silver_return_reconciliation)),
    ('dim_store_unique_key', (SELECT count() - count(DISTINCT store_id) FROM silver_dim_store)),
    ('dim_customer_unique_key', (SELECT count() - count(DISTINCT customer_id) FROM silver_dim_customer)),
    ('dim_product_unique_key', (SELECT count() - count(DISTINCT product_id) FROM silver_dim_product)),
    ('dim_terminal_unique_key', (SELECT count() - count(DISTINCT terminal_id) FROM silver_dim_terminal)),
    ('fact_sales_unique_line_key', (SELECT count() - count(DISTINCT record_hash) FROM silver_fact_sales)),
    ('fact_returns_unique_return_id', (SELECT count() - count(DISTINCT return_id) FROM silver_fact_returns)),
    ('trusted_scd2_no_overlaps', (
        SELECT count() FROM silver_dim_price one JOIN silver_dim_price other USING (product_id)
        WHERE one.price_version_sk < other.price_version_sk
            AND greatest(one.effective_from, other.effective_from) <= least(one.effective_to, other.effective_to))),
    ('source_scd2_overlap_rows', (SELECT count() FROM silver_price_review WHERE 'OVERLAPPING' IN review_reasons)),
    ('fact_sales_positive_business_values', (
        SELECT count() FROM silver_fact_sales WHERE NOT (quantity > 0 AND unit_price_eur > 0 AND net_sales_eur >= 0))),
    ('fact_sales_foreign_keys_resolved', (
        SELECT count() FROM silver_fact_sales
        WHERE (store_sk || terminal_sk || product_sk || price_version_sk || if(customer_id ISNULL, '', customer_sk)) ISNULL)),
    ('fact_sales_scd2_price_match', (SELECT count() FROM silver_fact_sales WHERE abs(unit_price_variance_eur) > 0.02)),
    ('fact_voids_zero_values', (
        SELECT count() FROM silver_voids WHERE is_trusted AND [quantity, discount_pct, net_revenue_eur] != [0, 0, 0])),
    ('fact_returns_within_original_sale', (SELECT quantity_violations + refund_violations FROM return_limit_violations)),
    ('trusted_sales_revenue_nonzero', (SELECT if(sum(net_sales_eur) > 0, 1, 0) FROM silver_fact_sales))
) checks(check_name, measured)

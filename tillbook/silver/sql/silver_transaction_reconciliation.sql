SELECT *,
    bronze_rows - (hash_conflict_rows + exact_duplicate_rows + valid_sales_rows + sales_review_rows + valid_void_rows
        + void_review_rows) AS reconciliation_difference,
    (SELECT sum(net_sales_eur)::DECIMAL(20, 2) FROM silver_fact_sales) AS trusted_net_sales_eur
FROM (
    SELECT count(*) AS bronze_rows,
        count(*) FILTER (distinct_payload_count > 1) AS hash_conflict_rows,
        count(*) FILTER (distinct_payload_count = 1 AND copy_number > 1) AS exact_duplicate_rows,
        count(sale.record_hash) FILTER (copy_number = 1) AS valid_sales_rows,
        count(review.record_hash) FILTER (copy_number = 1) AS sales_review_rows,
        count(*) FILTER (copy_number = 1 AND is_trusted) AS valid_void_rows,
        count(*) FILTER (copy_number = 1 AND NOT is_trusted) AS void_review_rows
    FROM line_copies
    LEFT JOIN silver_fact_sales sale USING (record_hash)
    LEFT JOIN silver_sales_review review USING (record_hash)
    LEFT JOIN silver_voids USING (record_hash)
)

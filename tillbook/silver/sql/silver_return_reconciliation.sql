SELECT count(*) AS bronze_rows,
    count(*) FILTER (retry_rank ISNULL) AS id_conflict_rows,
    count(*) FILTER (retry_rank > 1) AS exact_duplicate_rows,
    count(*) FILTER (retry_rank = 1 AND review_reasons = '') AS trusted_return_rows,
    count(*) FILTER (retry_rank = 1 AND review_reasons != '') AS return_review_rows,
    bronze_rows - (id_conflict_rows + exact_duplicate_rows + trusted_return_rows + return_review_rows)
        AS reconciliation_difference,
    (SELECT sum(refund_amount_eur)::DECIMAL(20, 2) FROM silver_fact_returns) AS trusted_refund_amount_eur
FROM silver_return_deduplication LEFT JOIN checked_returns USING (return_id)

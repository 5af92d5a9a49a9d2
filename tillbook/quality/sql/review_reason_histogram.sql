SELECT dataset_name, reason, count() AS affected_rows, count() FILTER (reasons = reason) AS sole_reason_rows,
    (row_number() OVER (PARTITION BY dataset_name ORDER BY count() DESC, reason))::INTEGER AS reason_rank
FROM (
    SELECT *, unnest(string_split(reasons, '|')) AS reason FROM (
        SELECT 'bronze_transactions_quarantine', quarantine_reasons FROM bronze_transactions_quarantine
        UNION ALL SELECT 'bronze_returns_quarantine', quarantine_reasons FROM bronze_returns_quarantine
        UNION ALL SELECT 'silver_sales_review', review_reasons FROM silver_sales_review
        UNION ALL SELECT 'silver_voids', review_reasons FROM silver_voids
        UNION ALL SELECT 'silver_returns_review', review_reasons FROM silver_returns_review
        UNION ALL SELECT 'silver_price_review', review_reasons FROM silver_price_review
    ) listed(dataset_name, reasons)
)
WHERE reason != ''
GROUP BY dataset_name, reason

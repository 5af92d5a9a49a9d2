SELECT batch_id, decision, count() FILTER (kind = 'line') AS delivered_lines,
    count() FILTER (kind = 'return') AS delivered_returns,
    if(decision = 'LOADED', delivered_lines + delivered_returns, 0) AS bronze_rows,
    ifnull(sum(amount) FILTER (kind = 'sale'), 0) AS net_sales_eur,
    ifnull(sum(amount) FILTER (kind = 'refund'), 0) AS refund_amount_eur
FROM batch_decisions LEFT JOIN (
    SELECT 'line', source_file, NULL FROM pos_transactions_after_batch
    UNION ALL SELECT 'return', source_file, NULL FROM pos_returns_after_batch
    UNION ALL SELECT 'sale', kept.source_file, net_sales_eur
        FROM silver_fact_sales_admitted JOIN silver_transactions_deduplicated_admitted kept USING (record_hash)
    UNION ALL SELECT 'refund', source_file, refund_amount_eur FROM checked_returns_admitted WHERE review_reasons = ''
) counted(kind, source_file, amount) ON batch_id = regexp_extract(source_file, 'BATCH_[0-9A-F]{16}')
GROUP BY batch_id, decision

SELECT 'sales' AS dataset_name, *
FROM (SELECT COLUMNS(*)::DECIMAL(20, 2) FROM silver_transaction_reconciliation)
    UNPIVOT INCLUDE NULLS (metric_value FOR metric_name IN (COLUMNS(*)))
UNION ALL
SELECT 'returns', *
FROM (SELECT COLUMNS(*)::DECIMAL(20, 2) FROM silver_return_reconciliation)
    UNPIVOT INCLUDE NULLS (metric_value FOR metric_name IN (COLUMNS(*)))

-- The checks of both layers, failures first; their descriptions are left open.
SELECT *, (row_number() OVER (ORDER BY status, severity, check_name))::INTEGER AS report_position
FROM (SELECT 'Silver' AS layer, * FROM silver_quality_gate UNION ALL SELECT 'Gold', * FROM gold_quality_gate)

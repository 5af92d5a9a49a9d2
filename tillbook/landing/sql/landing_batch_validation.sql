WITH lines AS (
    SELECT *, try_strptime(regexp_extract(source_file, '^[^_]*_(\d{8})', 1), '%Y%m%d')::DATE AS file_date,
        'INFO:LATE_ARRIVAL' IN data_quality_flag AS is_late,
        NOT EXISTS (FROM bronze_stores WHERE store_id = line.store_id) AS is_unknown_store,
        NOT EXISTS (FROM bronze_price_history WHERE product_id = line.product_id) AS is_unpriced
    FROM typed_transactions line
)
SELECT batch_id, count() AS row_count, count(DISTINCT source_file) FILTER (isodow(file_date) = 7) AS sunday_files,
    count() FILTER (ingestion_date != file_date) AS wrong_file_date_rows, count() FILTER (is_late) AS late_rows,
    count() FILTER (is_late AND ingestion_date <= order_date) AS invalid_late_rows,
    count(DISTINCT store_id) FILTER (is_unknown_store AND store_id > '') AS missing_stores,
    count(DISTINCT product_id) FILTER (is_unpriced AND product_id > '') AS missing_products,
    abs(late_rows / row_count - late_rate)::DECIMAL(30, 12) <= if(row_count < 10000, 0.10, 0.02) AS late_rate_ok,
    late_rate_ok AND sunday_files + wrong_file_date_rows + invalid_late_rows + missing_stores + missing_products = 0 AS passed
FROM lines JOIN batch_manifests USING (batch_id)
GROUP BY batch_id, late_rate

-- Every accepted till line, numbered among the copies of its record hash.
SELECT * EXCLUDE (payload), count(*) OVER same_hash AS source_row_count,
    count(DISTINCT payload) OVER same_hash AS distinct_payload_count,
    row_number() OVER (same_hash ORDER BY contains(data_quality_flag, 'INFO:DUPLICATE_TXN'), ingestion_date,
        source_file, batch_id, data_quality_flag) AS copy_number
FROM (
    SELECT * EXCLUDE (record_status), struct_pack(*COLUMNS(* EXCLUDE (record_hash, batch_id, ingestion_date,
        data_quality_flag, source_file, warning_codes, record_status))) AS payload
    FROM bronze_transactions_accepted
)
WINDOW same_hash AS (PARTITION BY record_hash)

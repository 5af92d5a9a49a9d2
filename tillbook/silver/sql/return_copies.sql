-- Every accepted return, numbered among the copies of its id.
SELECT * EXCLUDE (payload), count(*) OVER same_id AS source_row_count,
    count(DISTINCT payload) OVER same_id AS distinct_payload_count,
    row_number() OVER (same_id ORDER BY ingestion_date, source_file) AS copy_number
FROM (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (ingestion_date, source_file, warning_codes, record_status))) AS payload
    FROM bronze_returns_accepted
)
WINDOW same_id AS (PARTITION BY return_id)

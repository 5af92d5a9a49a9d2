SELECT record_hash, order_date, source_file, warning_codes FROM bronze_transactions_accepted WHERE warning_codes != ''

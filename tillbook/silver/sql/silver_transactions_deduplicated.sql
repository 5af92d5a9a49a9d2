SELECT * EXCLUDE (distinct_payload_count, copy_number) FROM line_copies WHERE distinct_payload_count = 1 AND copy_number = 1

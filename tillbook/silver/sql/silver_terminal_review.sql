SELECT * EXCLUDE (source_system) FROM terminal_claims WHERE review_reasons != ''

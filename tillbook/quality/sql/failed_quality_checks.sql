SELECT * EXCLUDE (status) FROM quality_check_order WHERE status = 'FAILED'

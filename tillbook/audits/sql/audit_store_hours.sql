SELECT record_hash, basket_id, store_id, order_date, order_time,
    json_extract_string(opening_hours, '$.' || lower(dayname(order_date))) AS opening_window,
    CASE WHEN ifnull(opening_window, 'closed') = 'closed' THEN 'CLOSED_DAY'
        WHEN NOT regexp_full_match(opening_window, '\d\d:\d\d-\d\d:\d\d') THEN 'UNREADABLE_HOURS'
        WHEN order_time[:5] < opening_window[:5] THEN 'BEFORE_OPENING'
        WHEN order_time[:5] >= opening_window[7:] THEN 'AFTER_CLOSING' END AS violation
FROM bronze_transactions_accepted JOIN silver_dim_store USING (store_id)
WHERE violation NOTNULL

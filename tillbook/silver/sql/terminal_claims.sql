-- What the lines of each store's till say about it.
SELECT store_id, pos_terminal_id AS terminal_id,
    list_sort(list_distinct(list(terminal_type))) AS observed_terminal_types,
    list_sort(list_distinct(list(is_self_checkout))) AS observed_self_checkout_flags,
    concat_ws('|',
        if(count(DISTINCT terminal_type) > 1, 'TERMINAL_TYPE_CONFLICT', NULL),
        if(count(DISTINCT is_self_checkout) > 1, 'SELF_CHECKOUT_FLAG_CONFLICT', NULL),
        if(count(terminal_type) < count(*), 'MISSING_TERMINAL_TYPE', NULL)
    ) AS review_reasons,
    min(source_system) AS source_system
FROM bronze_transactions_accepted
GROUP BY store_id, pos_terminal_id

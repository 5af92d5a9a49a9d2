SELECT order_date, is_promo_day, expected_week_id, count() AS line_count,
    count() FILTER (is_promo_period != is_promo_day) AS wrong_flag_lines,
    count() FILTER (promo_week_id != expected_week_id) AS wrong_week_lines
FROM (
    SELECT *, strftime(order_date, 'PW%Y-%V') AS expected_week_id,
        strftime(order_date, '%m-%d') BETWEEN '12-01' AND '12-23'
            OR regexp_full_match(strftime(order_date, '%m/%V'), '../47|0[34]/1[345]') AS is_promo_day
    FROM bronze_transactions_accepted
)
GROUP BY ALL

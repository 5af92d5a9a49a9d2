WITH days AS (
    SELECT product_id, order_date, count(effective_from) AS known,
        count() FILTER (order_date BETWEEN effective_from AND effective_to) AS matching_intervals,
        max(effective_price_eur) FILTER (order_date BETWEEN effective_from AND effective_to) AS matching_price,
        max({'since': effective_from, 'until': effective_to, 'price': effective_price_eur})
            FILTER (effective_from <= order_date) AS latest
    FROM (SELECT DISTINCT product_id, order_date FROM bronze_transactions_accepted)
    LEFT JOIN (SELECT * FROM bronze_price_history WHERE is_accepted) USING (product_id)
    GROUP BY product_id, order_date
)
SELECT record_hash, product_id, order_date, unit_price_eur, matching_intervals,
    CASE WHEN known = 0 THEN 'NO_HISTORY' WHEN latest ISNULL THEN 'BEFORE_HISTORY'
        WHEN latest.until < order_date THEN 'COVERAGE_GAP' ELSE 'FOUND' END AS lookup_status,
    if(lookup_status = 'FOUND', latest.price, NULL) AS as_of_price_eur,
    if('PRICE_' IN data_quality_flag, NULL, matching_intervals = 1 AND matching_price = unit_price_eur) AS price_matches
FROM bronze_transactions_accepted JOIN days USING (product_id, order_date)

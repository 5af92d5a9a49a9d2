-- One row per distinct profile of each accepted customer, with the number of customers who hold its card.
SELECT *, count(*) OVER customer AS profiles, (sum(copies) OVER customer)::BIGINT AS source_row_count,
    if(loyalty_card_id ISNULL, 0, count(DISTINCT customer_id) OVER (PARTITION BY loyalty_card_id)) AS card_holders
FROM (SELECT *, count(*) AS copies FROM bronze_customers WHERE is_accepted GROUP BY ALL)
WINDOW customer AS (PARTITION BY customer_id)

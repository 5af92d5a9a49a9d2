WITH RECURSIVE holdings AS (
    SELECT DISTINCT customer_id, loyalty_card_id FROM bronze_customers WHERE customer_id > '' AND loyalty_card_id > ''
), reachable(loyalty_card_id, holder) AS (
    SELECT loyalty_card_id, min(customer_id) FROM holdings GROUP BY ALL
    UNION
    SELECT other.loyalty_card_id, holder
    FROM reachable JOIN holdings own USING (loyalty_card_id) JOIN holdings other USING (customer_id)
)
SELECT DISTINCT customer_id, group_id, count(DISTINCT customer_id) OVER (PARTITION BY group_id) AS group_customers,
    count(DISTINCT loyalty_card_id) OVER (PARTITION BY group_id) AS group_cards
FROM holdings JOIN (SELECT loyalty_card_id, min(holder) AS group_id FROM reachable GROUP BY ALL) USING (loyalty_card_id)
QUALIFY group_customers > 1

SELECT customer_id, sha256(customer_id) AS customer_sk, usable_age AS age,
    CASE WHEN usable_age >= 65 THEN '65+' WHEN usable_age >= 50 THEN '50-64' WHEN usable_age >= 35 THEN '35-49'
        WHEN usable_age >= 25 THEN '25-34' WHEN usable_age >= 18 THEN '18-24' ELSE 'Unknown' END AS age_group,
    coalesce(gender_code, 'U') AS gender_code, is_member, loyalty_card_id,
    if(usable_age ISNULL, 'INVALID', 'VALID') AS age_quality_status,
    card_holders < 2 AS is_loyalty_card_unique, source_row_count
FROM (SELECT *, if(age BETWEEN 18 AND 100, age, NULL) AS usable_age FROM customer_profiles)
WHERE profiles = 1

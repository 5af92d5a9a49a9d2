SELECT customer_id, age AS source_age, loyalty_card_id, source_row_count, profiles AS distinct_profile_count,
    card_holders AS loyalty_card_customer_count,
    concat_ws('|',
        if(profiles > 1, 'CONFLICTING_CUSTOMER_PROFILE', NULL),
        if(age NOT BETWEEN 18 AND 100, 'AGE_OUT_OF_ANALYTICAL_RANGE', NULL),
        if(NOT is_member AND loyalty_card_id NOTNULL, 'NON_MEMBER_WITH_LOYALTY_CARD', NULL),
        if(card_holders > 1, 'DUPLICATE_LOYALTY_CARD', NULL),
        nullif(warning_codes, '')
    ) AS review_reasons
FROM (
    SELECT DISTINCT ON (customer_id) * FROM customer_profiles
    ORDER BY customer_id, sha256(concat(age, '||', lower(gender_code), '||', is_member, '||', loyalty_card_id))
)
WHERE review_reasons != ''

WITH cleaned AS (
    SELECT customer_id, TRY_CAST(regexp_extract(age, '^[+-]?\d+$') AS INTEGER) AS age,
        nullif(gender_code, '') AS gender_code,
        TRY_CAST(regexp_extract(is_member, '(?i)^(true|false|1|0)$') AS BOOLEAN) AS is_member,
        nullif(loyalty_card_id, '') AS loyalty_card_id,
        trimmed.gender_code AS gender_text, trimmed.is_member AS member_text
    FROM (SELECT trim(COLUMNS(*), ' ') FROM customer_master) trimmed
)
SELECT * EXCLUDE (gender_text, member_text),
    concat_ws('|',
        if(customer_id > '', NULL, 'ERR:MISSING_CUSTOMER_ID'),
        if(age ISNULL, 'ERR:INVALID_AGE', NULL),
        if(NOT regexp_full_match(gender_text, '[MFDU]'), 'ERR:INVALID_GENDER_CODE', NULL),
        if(member_text NOTNULL AND is_member ISNULL, 'ERR:INVALID_MEMBER_FLAG', NULL),
        if(is_member AND loyalty_card_id ISNULL, 'ERR:MISSING_LOYALTY_CARD', NULL)
    ) AS quarantine_reasons,
    concat_ws('|',
        if(age NOT BETWEEN 0 AND 120, 'WARN:AGE_OUT_OF_RANGE', NULL),
        if(NOT is_member AND loyalty_card_id NOTNULL, 'WARN:CARD_FOR_NON_MEMBER', NULL)
    ) AS warning_codes,
    quarantine_reasons = '' AS is_accepted
FROM cleaned

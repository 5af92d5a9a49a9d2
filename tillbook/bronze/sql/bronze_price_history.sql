WITH cleaned AS (
    SELECT * REPLACE (
            TRY_CAST(regexp_extract(effective_price_eur, '^[+-]?[\d.]+$') AS DECIMAL(10, 2)) AS effective_price_eur,
            TRY_CAST(regexp_extract(effective_from, '^\d{4}-\d\d-\d\d$') AS DATE) AS effective_from,
            TRY_CAST(regexp_extract(effective_to, '^\d{4}-\d\d-\d\d$') AS DATE) AS effective_to,
            TRY_CAST(regexp_extract(is_promo_price, '(?i)^(true|false|1|0)$') AS BOOLEAN) AS is_promo_price,
            TRY_CAST(regexp_extract(vat_rate, '^[+-]?[\d.]+$') AS DECIMAL(5, 4)) AS vat_rate),
        trimmed.is_promo_price AS flag_text
    FROM (SELECT trim(COLUMNS(*), ' ') FROM price_history) trimmed
)
SELECT * EXCLUDE (flag_text),
    concat_ws('|',
        if(product_id > '', NULL, 'ERR:MISSING_PRODUCT_ID'),
        if(product_name > '', NULL, 'ERR:MISSING_PRODUCT_NAME'),
        if(category > '', NULL, 'ERR:MISSING_CATEGORY'),
        if(subcategory > '', NULL, 'ERR:MISSING_SUBCATEGORY'),
        if(default_brand > '', NULL, 'ERR:MISSING_DEFAULT_BRAND'),
        if(effective_price_eur > 0, NULL, 'ERR:INVALID_EFFECTIVE_PRICE'),
        if(effective_from ISNULL, 'ERR:INVALID_EFFECTIVE_FROM', NULL),
        if(effective_to ISNULL, 'ERR:INVALID_EFFECTIVE_TO', NULL),
        if(effective_from > effective_to, 'ERR:INVALID_EFFECTIVE_RANGE', NULL),
        if(flag_text NOTNULL AND is_promo_price ISNULL, 'ERR:INVALID_PROMO_PRICE_FLAG', NULL),
        if(unit > '', NULL, 'ERR:MISSING_UNIT'),
        if(vat_rate NOT IN (0.07, 0.19), 'ERR:INVALID_VAT_RATE', NULL)
    ) AS quarantine_reasons,
    quarantine_reasons = '' AS is_accepted
FROM cleaned

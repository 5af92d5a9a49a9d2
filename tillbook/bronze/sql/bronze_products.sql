WITH cleaned AS (
    SELECT * REPLACE (
            TRY_CAST(regexp_extract(is_private_label_eligible, '(?i)^(true|false|1|0)$') AS BOOLEAN)
                AS is_private_label_eligible,
            TRY_CAST(regexp_extract(price_min_eur, '^[+-]?[\d.]+$') AS DECIMAL(10, 2)) AS price_min_eur,
            TRY_CAST(regexp_extract(price_max_eur, '^[+-]?[\d.]+$') AS DECIMAL(10, 2)) AS price_max_eur,
            nullif(seasonal_months, '') AS seasonal_months,
            TRY_CAST(regexp_extract(vat_rate, '^[+-]?[\d.]+$') AS DECIMAL(5, 4)) AS vat_rate),
        trimmed.is_private_label_eligible AS flag_text
    FROM (SELECT trim(COLUMNS(*), ' ') FROM product_master) trimmed
)
SELECT * EXCLUDE (flag_text),
    concat_ws('|',
        if(product_id > '', NULL, 'ERR:MISSING_PRODUCT_ID'),
        if(product_name > '', NULL, 'ERR:MISSING_PRODUCT_NAME'),
        if(category > '', NULL, 'ERR:MISSING_CATEGORY'),
        if(subcategory > '', NULL, 'ERR:MISSING_SUBCATEGORY'),
        if(default_brand > '', NULL, 'ERR:MISSING_DEFAULT_BRAND'),
        if(flag_text NOTNULL AND is_private_label_eligible ISNULL, 'ERR:INVALID_PRIVATE_LABEL_ELIGIBILITY', NULL),
        if(price_min_eur ISNULL, 'ERR:INVALID_MIN_PRICE', NULL),
        if(price_max_eur ISNULL, 'ERR:INVALID_MAX_PRICE', NULL),
        if(price_min_eur < 0, 'ERR:NEGATIVE_MIN_PRICE', NULL),
        if(price_min_eur > price_max_eur, 'ERR:PRICE_RANGE_REVERSED', NULL),
        if(unit > '', NULL, 'ERR:MISSING_UNIT'),
        if(vat_rate NOT IN (0.07, 0.19), 'ERR:INVALID_VAT_RATE', NULL)
    ) AS quarantine_reasons,
    quarantine_reasons = '' AS is_accepted
FROM cleaned

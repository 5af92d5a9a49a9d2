WITH cleaned AS (
    SELECT * REPLACE (
            upper(country_code) AS country_code, upper(size_class) AS size_class, upper(currency) AS currency,
            TRY_CAST(regexp_extract(terminal_count, '^[+-]?\d+$') AS INTEGER) AS terminal_count),
        trimmed.terminal_count AS count_text
    FROM (SELECT trim(COLUMNS(*), ' ') FROM store_master) trimmed
)
SELECT * EXCLUDE (count_text),
    concat_ws('|',
        if(store_id > '', NULL, 'MISSING_STORE_ID'),
        if(city > '', NULL, 'MISSING_CITY'),
        if(regexp_full_match(country_code, '[A-Z]{2}'), NULL, 'INVALID_COUNTRY_CODE'),
        if(count_text > '', if(terminal_count ISNULL, 'INVALID_TERMINAL_COUNT', NULL), 'MISSING_TERMINAL_COUNT'),
        if(terminal_count < 1, 'NON_POSITIVE_TERMINAL_COUNT', NULL),
        if(opening_hours > '', if(json_valid(opening_hours), NULL, 'INVALID_OPENING_HOURS_JSON'), 'MISSING_OPENING_HOURS'),
        if(regexp_full_match(currency, '[A-Z]{3}'), NULL, 'INVALID_CURRENCY')
    ) AS quarantine_reasons,
    quarantine_reasons = '' AS is_accepted
FROM cleaned

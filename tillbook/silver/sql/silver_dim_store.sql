SELECT store_id, sha256(store_id) AS store_sk, city, district, postal_code, street, region, country_code,
    country_name, size_class, terminal_count, source_system, opening_hours, currency, copies AS source_row_count
FROM store_profiles
WHERE profiles = 1

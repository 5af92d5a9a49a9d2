WITH classed AS (
    SELECT CASE WHEN 'ERR' IN data_quality_flag THEN 'err' WHEN 'WARN' IN data_quality_flag THEN 'warn'
        WHEN 'INFO' IN data_quality_flag THEN 'info' ELSE 'ok' END AS row_class, source_file
    FROM pos_transactions
), counted AS (
    SELECT row_class, count(source_file) AS row_count,
        100 * count(source_file) / greatest(sum(count(source_file)) OVER (), 1) AS observed_pct,
        agreed::DOUBLE AS expected_pct
    FROM (VALUES ('ok', 97.2), ('warn', 1.5), ('err', 0.9), ('info', 0.4)) rates(row_class, agreed)
    LEFT JOIN classed USING (row_class)
    GROUP BY row_class, agreed
)
SELECT *, abs(observed_pct - expected_pct) <= 0.75 AS passed FROM counted

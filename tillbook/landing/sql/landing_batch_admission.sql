WITH requested AS (
    SELECT batch_id, start_date, end_date,
        ifnull((
            SELECT list(published.batch_id ORDER BY published.batch_id) FROM batch_manifests published
            WHERE published.published_at_utc NOTNULL
                AND published.start_date <= request.end_date AND published.end_date >= request.start_date
        ), []) AS overlapping_batch_ids,
        (SELECT min(effective_from) FROM bronze_price_history) AS price_start_date,
        (SELECT max(effective_to) FROM bronze_price_history) AS price_end_date
    FROM batch_manifests request WHERE published_at_utc ISNULL
)
SELECT *, ifnull(start_date >= price_start_date AND end_date <= price_end_date, false) AS within_price_history,
    within_price_history AND len(overlapping_batch_ids) = 0 AND start_date <= end_date AS is_admitted
FROM requested

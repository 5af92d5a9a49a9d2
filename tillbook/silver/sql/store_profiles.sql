-- One row per distinct profile of each accepted store.
SELECT *, count(*) OVER (PARTITION BY store_id) AS profiles
FROM (
    SELECT *, count(*) AS copies
    FROM (
        SELECT terminal_count, nullif(COLUMNS(* EXCLUDE (terminal_count, quarantine_reasons, is_accepted)), '')
        FROM bronze_stores WHERE is_accepted
    )
    GROUP BY ALL
)

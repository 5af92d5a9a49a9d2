WITH monthly AS (SELECT * FROM report_slicer_kpis WHERE category = '(all)'),
grid AS (
    SELECT store_id, unnest((SELECT list(DISTINCT year_month) FROM reporting_dim_date)) AS year_month
    FROM monthly WHERE year_month = '(all)'
), compared AS (
    SELECT store_id, year_month, revenue_eur, lag(revenue_eur) OVER months AS previous_month_revenue_eur,
        (ifnull(revenue_eur, 0) - previous_month_revenue_eur) / nullif(previous_month_revenue_eur, 0) AS month_over_month,
        sum(revenue_eur) OVER (PARTITION BY store_id, year_month[:4] ORDER BY year_month) AS year_to_date_revenue_eur
    FROM grid LEFT JOIN monthly USING (store_id, year_month)
    WINDOW months AS (PARTITION BY store_id ORDER BY year_month)
)
SELECT *, ['▼ ', '– ', '▲ '][2 + sign(month_over_month)]
    || round(abs(100 * month_over_month)::DECIMAL(30, 9), 1) || '% MoM' AS mom_label
FROM compared

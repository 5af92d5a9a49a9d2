SELECT day AS calendar_date, day AS date_key, year(day)::INTEGER AS year, quarter(day)::INTEGER AS quarter_number,
    'Q' || quarter_number AS quarter, month(day)::INTEGER AS month_number, monthname(day) AS month_name,
    strftime(day, '%Y-%m') AS year_month, week(day)::INTEGER AS week_of_year, dayofmonth(day)::INTEGER AS day_of_month,
    isodow(day)::INTEGER AS day_of_week_number, dayname(day) AS day_of_week, isodow(day) > 5 AS is_weekend,
    isodow(day) = 7 AS is_sunday
FROM (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS day FROM trade_events)

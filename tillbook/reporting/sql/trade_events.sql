-- Sales and returns as one list, each dated by the day on which it happened.
SELECT order_date AS event_date, * FROM described_sales
UNION ALL BY NAME
SELECT return_date AS event_date, year_month, store_id, product_id, product_name, category, return_id, return_quantity,
    refund_amount_eur
FROM described_returns

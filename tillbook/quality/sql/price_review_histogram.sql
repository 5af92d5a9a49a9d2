SELECT review_reasons, count() AS versions, count(DISTINCT product_id) AS products FROM silver_price_review GROUP BY ALL

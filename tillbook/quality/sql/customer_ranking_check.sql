SELECT count() AS customers, least(customers, 1000) AS ranked_customers, ranked_customers AS distinct_ranks,
    min(1::BIGINT) AS first_rank, nullif(ranked_customers, 0) AS last_rank
FROM silver_dim_customer

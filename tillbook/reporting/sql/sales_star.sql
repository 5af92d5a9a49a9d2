-- The sales star as read through the reporting views; the line key is left open.
SELECT basket_id, product_id, order_date, hour(order_timestamp)::INTEGER AS order_hour, store_sk AS store_key,
    sale.product_sk AS product_key, sale.customer_sk AS customer_key, customer_type, quantity,
    effective_list_price_eur AS list_price_eur, pre_discount_sales_eur AS gross_sales_eur, net_sales_eur,
    membership_active AS is_loyalty_member, coupon_applied AS is_coupon_applied, size_class AS store_size_class,
    default_brand AS brand, MAP {'M': 'Male', 'F': 'Female', 'D': 'Diverse', 'U': 'Unknown'}[gender_code] AS gender
FROM described_sales sale JOIN silver_dim_product USING (product_id) LEFT JOIN silver_dim_customer USING (customer_id)

SELECT return_id, original_basket_id, product_id, return_date, return_quantity, refund_amount_eur, sale_order_date,
    sold_quantity, original_net_sales_eur, sale_net_unit_price_eur, base_review_reasons
FROM checked_returns

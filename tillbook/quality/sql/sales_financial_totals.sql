SELECT ifnull(customer_type, '(all)') AS customer_type, count() AS sales_lines, count(DISTINCT basket_id) AS baskets,
    count(DISTINCT transaction_id) AS transactions,
    sum(COLUMNS('^(pre_discount_sales|discount_amount|net_sales|net_sales_ex_vat|vat_amount)_eur$')),
    count() FILTER (greatest(abs(net_sales_eur + discount_amount_eur - pre_discount_sales_eur),
        abs(net_sales_eur - vat_amount_eur - net_sales_ex_vat_eur)) > 0.03) AS non_reconciling_lines
FROM silver_fact_sales sale
GROUP BY ROLLUP (sale.customer_type)

-- with: fact_internet_sales, fact_reseller_sales
WITH headers AS (SELECT DISTINCT ON (sales_order_id) sales_order_id, modified_date FROM order_headers),
lines AS (SELECT DISTINCT ON (sales_order_detail_id) sales_order_detail_id, modified_date FROM order_details),
sales AS (
    SELECT 'internet' AS channel, *, NULL::BIGINT AS reseller_sk FROM fact_internet_sales
    UNION ALL BY NAME
    SELECT 'reseller' AS channel, *, NULL::BIGINT AS customer_sk FROM fact_reseller_sales
)
SELECT channel, order_detail_id, sale_pk, date_key, customer_sk, reseller_sk, product_sk, quantity, unit_price,
       subtotal, tax, freight, total
FROM sales
JOIN headers h ON h.sales_order_id = sale_pk JOIN lines l ON l.sales_order_detail_id = order_detail_id
WHERE h.modified_date BETWEEN l.modified_date - INTERVAL 400 DAYS AND l.modified_date + INTERVAL 400 DAYS

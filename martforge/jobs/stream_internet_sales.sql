-- with: fact_internet_sales
SELECT sale_pk, order_detail_id, date_key, customer_sk, product_sk, quantity, unit_price, subtotal, tax, freight, total
FROM fact_internet_sales

-- with: fact_internet_sales, extract_order_headers
WITH f AS (
    SELECT fi.*, h.order_date < TIMESTAMP '2024-01-01 00:00:00' AS first_run
    FROM fact_internet_sales fi JOIN extract_order_headers h ON h.order_id = fi.sale_pk
), n1 AS (SELECT count(*) AS n FROM f WHERE first_run)
SELECT CASE WHEN first_run THEN 0 ELSE (SELECT n FROM n1) END
           + row_number() OVER (PARTITION BY first_run ORDER BY sale_pk, order_detail_id) AS sale_sk,
       sale_pk, order_detail_id, date_key, customer_sk, product_sk, quantity, unit_price, subtotal, tax, freight, total,
       CASE WHEN first_run THEN TIMESTAMP '2024-01-01 00:00:00' ELSE TIMESTAMP '2024-02-01 00:00:00' END AS load_ts
FROM f

-- with: fact_internet_sales, extract_products
WITH dp AS (SELECT row_number() OVER (ORDER BY product_id) AS product_sk, category FROM extract_products)
SELECT CAST(f.date_key // 10000 AS INTEGER) AS year, CAST((f.date_key // 100) % 100 AS INTEGER) AS month, dp.category,
       CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.quantity * f.unit_price) AS DECIMAL(38,4)) AS line_revenue,
       count(DISTINCT f.sale_pk) AS orders
FROM fact_internet_sales f LEFT JOIN dp ON dp.product_sk = f.product_sk
GROUP BY ALL

-- with: fact_internet_sales, dim_customer_first_load
SELECT CAST(f.date_key // 10000 AS INTEGER) AS year, c.country, count(DISTINCT f.customer_sk) AS customers,
       count(DISTINCT f.sale_pk) AS orders, CAST(sum(f.quantity * f.unit_price) AS DECIMAL(38,4)) AS line_revenue
FROM fact_internet_sales f LEFT JOIN dim_customer_first_load c ON c.customer_sk = f.customer_sk
GROUP BY ALL

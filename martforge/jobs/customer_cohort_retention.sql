-- with: fact_internet_sales, dim_customer_first_load
WITH orders AS (
    SELECT DISTINCT c.customer_pk, f.sale_pk, date_trunc('month', strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d'))::DATE AS month, f.total
    FROM fact_internet_sales f JOIN dim_customer_first_load c ON c.customer_sk = f.customer_sk),
firsts AS (SELECT customer_pk, min(month) AS cohort FROM orders GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT f.cohort, CAST(date_diff('month', f.cohort, o.month) AS INTEGER) AS months_since, s.cohort_size,
       count(DISTINCT o.customer_pk) AS customers, count(DISTINCT o.sale_pk) AS orders, CAST(sum(o.total) AS DECIMAL(28,4)) AS total
FROM orders o JOIN firsts f ON f.customer_pk = o.customer_pk JOIN sizes s ON s.cohort = f.cohort
GROUP BY ALL

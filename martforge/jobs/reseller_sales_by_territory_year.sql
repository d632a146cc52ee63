-- with: fact_reseller_sales, upsert_dim_reseller
WITH r AS (
    SELECT CAST(f.date_key // 10000 AS INTEGER) AS year, d.country AS territory, f.sale_pk, f.total,
           f.quantity * f.unit_price AS revenue
    FROM fact_reseller_sales f LEFT JOIN upsert_dim_reseller d ON d.reseller_sk = f.reseller_sk
), o AS (SELECT year, territory, sale_pk, any_value(total) AS total, sum(revenue) AS revenue FROM r GROUP BY ALL)
SELECT year, territory, count(*) AS orders, CAST(sum(total) AS DECIMAL(28,4)) AS order_total,
       CAST(sum(revenue) AS DECIMAL(38,4)) AS line_revenue
FROM o GROUP BY ALL

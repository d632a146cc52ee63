-- with: extract_order_headers
WITH y AS (
    SELECT sales_person_id, CAST(year(order_date) AS INTEGER) AS year, count(*) AS orders,
           CAST(sum(totaldue) AS DECIMAL(28,4)) AS sales
    FROM extract_order_headers
    WHERE sales_person_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT y.sales_person_id, y.year, y.orders, y.sales, s.sales_quota,
       CASE WHEN s.sales_quota > 0 THEN round(CAST(y.sales AS DOUBLE) / CAST(s.sales_quota AS DOUBLE), 6) END AS attainment
FROM y LEFT JOIN sales_staff s ON s.business_entity_id = y.sales_person_id

-- with: extract_order_headers, upsert_dim_salesperson
SELECT h.sales_person_id, any_value(d.salesperson_name) AS salesperson_name, count(*) AS orders,
       CAST(sum(h.totaldue) AS DECIMAL(28,4)) AS totaldue
FROM extract_order_headers h LEFT JOIN upsert_dim_salesperson d ON d.salesperson_pk = h.sales_person_id
WHERE h.sales_person_id IS NOT NULL
GROUP BY h.sales_person_id

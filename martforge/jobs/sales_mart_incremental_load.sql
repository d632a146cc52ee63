-- with: fact_internet_sales, fact_reseller_sales, extract_order_headers
SELECT 'internet' AS channel, f.sale_pk, f.order_detail_id, f.date_key, f.quantity, f.unit_price, f.total,
       CASE WHEN h.order_date < TIMESTAMP '2024-01-01 00:00:00' THEN 1 ELSE 2 END AS load_run
FROM fact_internet_sales f JOIN extract_order_headers h ON h.order_id = f.sale_pk
UNION ALL
SELECT 'reseller', f.sale_pk, f.order_detail_id, f.date_key, f.quantity, f.unit_price, f.total,
       CASE WHEN h.order_date < TIMESTAMP '2024-01-01 00:00:00' THEN 1 ELSE 2 END
FROM fact_reseller_sales f JOIN extract_order_headers h ON h.order_id = f.sale_pk

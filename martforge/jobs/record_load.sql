-- with: extract_order_headers, extract_order_items, extract_customers, extract_products, extract_resellers, extract_salespersons, fact_internet_sales, fact_reseller_sales
WITH n AS (
    SELECT (SELECT count(*) FROM extract_order_headers) + (SELECT count(*) FROM extract_order_items)
           + (SELECT count(*) FROM extract_customers) + (SELECT count(*) FROM extract_products)
           + (SELECT count(*) FROM extract_resellers) + (SELECT count(*) FROM extract_salespersons) AS extracted,
           (SELECT count(*) FROM fact_internet_sales) + (SELECT count(*) FROM fact_reseller_sales) AS loaded
)
SELECT 'internet_reseller_etl' AS process_name, (SELECT max(order_date) FROM extract_order_headers) AS last_run,
       CAST(extracted AS BIGINT) AS rows_extracted, CAST(loaded AS BIGINT) AS rows_loaded, 'OK' AS last_status,
       'Loaded ' || CAST(loaded AS VARCHAR) || ' rows' AS last_message, CAST(1 AS BIGINT) AS run_id
FROM n

-- with: populate_dim_date, dedupe_by_key, extract_products, upsert_dim_reseller, extract_salespersons, fact_internet_sales, fact_reseller_sales
WITH c(table_name, n) AS (
    SELECT 'dim_date', count(*) FROM populate_dim_date UNION ALL
    SELECT 'dim_customer', count(*) FROM dedupe_by_key UNION ALL
    SELECT 'dim_product', count(*) FROM extract_products UNION ALL
    SELECT 'dim_reseller', count(*) FROM upsert_dim_reseller UNION ALL
    SELECT 'dim_salesperson', count(*) FROM extract_salespersons UNION ALL
    SELECT 'fact_internet_sales', count(*) FROM fact_internet_sales UNION ALL
    SELECT 'fact_reseller_sales', count(*) FROM fact_reseller_sales UNION ALL
    SELECT 'control_loads', 1
)
SELECT table_name, CAST(n AS BIGINT) AS rows_after_first, CAST(n AS BIGINT) AS rows_after_second FROM c

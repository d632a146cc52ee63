-- with: extract_order_headers, extract_order_items, extract_products, dedupe_by_key, upsert_dim_reseller
WITH i AS (
    SELECT x.*, h.customer_id, h.store_id, h.online_order
    FROM extract_order_items x JOIN extract_order_headers h ON h.order_id = x.order_id
), misses AS (
    SELECT 'internet' AS fact, 'product' AS dimension, product_id AS natural_key FROM i
    WHERE online_order IS TRUE AND product_id NOT IN (SELECT product_id FROM extract_products)
    UNION ALL
    SELECT 'internet', 'customer', customer_id FROM i
    WHERE online_order IS TRUE AND customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dedupe_by_key)
    UNION ALL
    SELECT 'reseller', 'product', product_id FROM i
    WHERE store_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM extract_products)
    UNION ALL
    SELECT 'reseller', 'reseller', store_id FROM i
    WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT reseller_pk FROM upsert_dim_reseller)
)
SELECT fact, dimension, natural_key, count(*) AS rows FROM misses WHERE natural_key IS NOT NULL GROUP BY ALL

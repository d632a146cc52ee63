-- with: extract_order_items, extract_order_headers, dim_product_type2
WITH priced AS (
    SELECT year(h.order_date) AS year, v.product_category AS category, i.order_qty * v.list_price AS value,
           i.line_total, v.list_price IS NOT NULL AS known
    FROM extract_order_items i JOIN extract_order_headers h ON h.order_id = i.order_id
    LEFT JOIN dim_product_type2 v ON v.product_pk = i.product_id AND v.start_date <= h.order_date
                                 AND (v.end_date IS NULL OR h.order_date < v.end_date)),
sums AS (
    SELECT year, category, count(*) AS lines, count(*) FILTER (NOT known) AS unpriced_lines,
           coalesce(sum(value) FILTER (known), 0) AS list_value, coalesce(sum(line_total) FILTER (known), 0) AS charged
    FROM priced GROUP BY ALL)
SELECT CAST(year AS INTEGER) AS year, category, lines, unpriced_lines, CAST(list_value AS DECIMAL(38,4)) AS list_value,
       CAST(charged AS DECIMAL(38,4)) AS charged, CASE WHEN list_value <> 0 THEN CAST(charged AS DOUBLE) / CAST(list_value AS DOUBLE) END AS price_ratio
FROM sums

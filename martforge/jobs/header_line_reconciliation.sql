WITH h AS (SELECT DISTINCT sales_order_id, sub_total FROM order_headers),
l AS (SELECT DISTINCT sales_order_id, sales_order_detail_id, line_total FROM order_details),
s AS (SELECT sales_order_id, CAST(sum(line_total) AS DECIMAL(28,4)) AS lines_total, count(*) AS lines FROM l GROUP BY 1),
j AS (
    SELECT h.sales_order_id, h.sub_total, coalesce(s.lines_total, CAST(0 AS DECIMAL(28,4))) AS lines_total,
           coalesce(s.lines, 0) AS lines
    FROM h LEFT JOIN s ON s.sales_order_id = h.sales_order_id
)
SELECT sales_order_id, sub_total, lines_total, lines, CAST(sub_total - lines_total AS DECIMAL(29,4)) AS difference
FROM j WHERE sub_total <> lines_total

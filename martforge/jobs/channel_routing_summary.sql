-- with: extract_order_headers, extract_order_items
WITH routes(route) AS (VALUES ('internet_only'), ('reseller_only'), ('both'), ('neither')),
c AS (
    SELECT CASE WHEN h.online_order IS TRUE AND h.store_id IS NULL THEN 'internet_only'
                WHEN h.online_order IS NOT TRUE AND h.store_id IS NOT NULL THEN 'reseller_only'
                WHEN h.online_order IS TRUE AND h.store_id IS NOT NULL THEN 'both'
                ELSE 'neither' END AS route, count(*) AS lines
    FROM extract_order_items i JOIN extract_order_headers h ON h.order_id = i.order_id
    GROUP BY 1
)
SELECT routes.route, CAST(coalesce(c.lines, 0) AS BIGINT) AS lines FROM routes LEFT JOIN c ON c.route = routes.route

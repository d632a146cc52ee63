-- with: fact_internet_sales, dim_customer_first_load, extract_order_headers
WITH lines AS (
    SELECT f.order_detail_id, f.sale_pk, f.date_key, h.order_date, c.*
    FROM fact_internet_sales f JOIN extract_order_headers h ON h.order_id = f.sale_pk
    LEFT JOIN dim_customer_first_load c ON c.customer_sk = f.customer_sk),
latest AS (
    SELECT l.order_detail_id, max(struct_pack(t := x.modified_date, i := x.change_id)) AS last
    FROM lines l JOIN customer_changes x ON x.customer_id = l.customer_pk AND x.modified_date <= l.order_date GROUP BY 1)
SELECT l.order_detail_id, l.sale_pk, l.date_key, l.customer_pk,
       CASE WHEN x.change_id IS NULL THEN l.customer_name ELSE regexp_replace(coalesce(x.first_name, '') || ' ' || coalesce(x.last_name, ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END AS customer_name,
       CASE WHEN x.change_id IS NULL THEN l.email ELSE nullif(x.email, '') END AS email,
       CASE WHEN x.change_id IS NULL THEN l.city ELSE nullif(x.city, '') END AS city,
       CASE WHEN x.change_id IS NULL THEN l.state ELSE s.name END AS state,
       CASE WHEN x.change_id IS NULL THEN l.country ELSE s.country_name END AS country, x.modified_date AS valid_from
FROM lines l LEFT JOIN latest t ON t.order_detail_id = l.order_detail_id
LEFT JOIN customer_changes x ON x.customer_id = l.customer_pk AND x.change_id = t.last.i AND x.modified_date = t.last.t
LEFT JOIN state_provinces s ON s.state_province_id = x.state_province_id

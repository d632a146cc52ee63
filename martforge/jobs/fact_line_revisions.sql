WITH headers AS (
    SELECT sales_order_id, order_date, online_order_flag, customer_id, sub_total, tax_amt, freight, total_due,
           modified_date, -1 AS change_id, FALSE AS gone
    FROM order_headers
    UNION
    SELECT sales_order_id, order_date, online_order_flag, customer_id, sub_total, tax_amt, freight, total_due,
           modified_date, change_id, is_cancelled
    FROM order_changes
), lines AS (
    SELECT sales_order_detail_id, sales_order_id, product_id, order_qty, unit_price, modified_date, -1 AS change_id, FALSE AS gone
    FROM order_details
    UNION
    SELECT sales_order_detail_id, sales_order_id, product_id, order_qty, unit_price, modified_date, change_id, is_deleted
    FROM order_line_changes
), states AS (
    SELECT 1 AS state, * EXCLUDE (modified_date, change_id, gone) FROM headers WHERE change_id = -1
    UNION ALL
    SELECT 2, * EXCLUDE (modified_date, change_id, gone) FROM headers
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY modified_date DESC, change_id DESC) = 1 AND NOT gone
), state_lines AS (
    SELECT 1 AS state, * EXCLUDE (modified_date, change_id, gone) FROM lines WHERE change_id = -1
    UNION ALL
    SELECT 2, * EXCLUDE (modified_date, change_id, gone) FROM lines
    QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY modified_date DESC, change_id DESC) = 1 AND NOT gone
), sales AS (
    SELECT h.state, c.channel, l.sales_order_detail_id AS order_detail_id, h.sales_order_id AS sale_pk,
           CAST(strftime(h.order_date, '%Y%m%d') AS INTEGER) AS date_key,
           CASE c.channel WHEN 'internet' THEN a.customer_id ELSE a.store_id END AS buyer_pk, p.product_id AS product_pk,
           l.order_qty AS quantity, l.unit_price, h.sub_total AS subtotal, h.tax_amt AS tax, h.freight, h.total_due AS total
    FROM states h
    JOIN state_lines l USING (state, sales_order_id)
    LEFT JOIN customer_accounts a ON a.customer_id = h.customer_id
    LEFT JOIN products p ON p.product_id = l.product_id
    JOIN (VALUES ('internet'), ('reseller')) c(channel)
      ON CASE c.channel WHEN 'internet' THEN h.online_order_flag IS TRUE ELSE a.store_id IS NOT NULL END
    WHERE h.order_date >= TIMESTAMP '2000-01-01 00:00:00'
)
SELECT * EXCLUDE (state), min(state) AS load_run
FROM sales GROUP BY ALL HAVING max(state) = 2

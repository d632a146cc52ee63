-- with: fact_internet_sales
WITH o AS (
    SELECT date_key, sale_pk, any_value(subtotal) AS subtotal, any_value(tax) AS tax, any_value(freight) AS freight,
           any_value(total) AS total, count(*) AS lines
    FROM fact_internet_sales GROUP BY ALL
)
SELECT date_key, count(*) AS orders, CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(subtotal) AS DECIMAL(28,4)) AS subtotal,
       CAST(sum(tax) AS DECIMAL(28,4)) AS tax, CAST(sum(freight) AS DECIMAL(28,4)) AS freight,
       CAST(sum(total) AS DECIMAL(28,4)) AS total
FROM o GROUP BY ALL

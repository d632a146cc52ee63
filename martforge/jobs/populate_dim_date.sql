SELECT DISTINCT CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key, CAST(order_date AS DATE) AS date_actual,
       CAST(year(order_date) AS SMALLINT) AS year, CAST(quarter(order_date) AS SMALLINT) AS quarter,
       CAST(month(order_date) AS SMALLINT) AS month, CAST(day(order_date) AS SMALLINT) AS day,
       CAST(isodow(order_date) AS SMALLINT) AS weekday
FROM order_headers WHERE order_date >= TIMESTAMP '2000-01-01 00:00:00'

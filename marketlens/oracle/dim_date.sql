WITH b AS (SELECT MIN(order_purchase_timestamp)::DATE AS lo, MAX(order_purchase_timestamp)::DATE AS hi FROM purchases),
d AS (SELECT CAST(x AS DATE) AS date_key FROM b, generate_series(b.lo::TIMESTAMP, b.hi::TIMESTAMP, INTERVAL 1 DAY) t(x))
SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(quarter(date_key) AS INTEGER) AS quarter,
       CAST(month(date_key) AS INTEGER) AS month, strftime(date_key, '%b') AS month_name, strftime(date_key, '%Y-%m') AS year_month,
       date_trunc('month', date_key)::DATE AS month_start, date_trunc('week', date_key)::DATE AS week_start,
       CAST(isodow(date_key) AS INTEGER) AS day_of_week, strftime(date_key, '%a') AS day_name, isodow(date_key) >= 6 AS is_weekend,
       date_key >= DATE '2017-01-01' AND date_key < DATE '2018-09-01' AS in_analysis_window,
       date_key <= DATE '2018-08-22' AS is_complete_data
FROM d

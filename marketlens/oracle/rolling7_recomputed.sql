WITH o AS (SELECT DISTINCT * FROM purchases),
it AS (SELECT order_id, COUNT(*) AS item_count, SUM(price + freight_value) AS order_revenue
       FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
rl AS (
  SELECT order_id, review_score FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY review_answer_timestamp DESC NULLS FIRST, review_id) AS rn
    FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1),
f AS (
  SELECT o.order_id, o.customer_id, o.order_purchase_timestamp::DATE AS order_date,
         o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
         o.order_status = 'delivered' AS is_delivered,
         o.order_status IN ('canceled', 'unavailable') AS is_canceled,
         o.order_purchase_timestamp >= TIMESTAMP '2017-01-01' AND o.order_purchase_timestamp < TIMESTAMP '2018-09-01'
           AS in_analysis_window,
         COALESCE(it.order_revenue, 0) AS order_revenue,
         CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
              THEN ROUND(CAST(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS DECIMAL(20, 0))
                         / 86400000000, 2) END AS delivery_days,
         CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
              THEN o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE END AS is_late,
         rl.review_score
  FROM o LEFT JOIN it USING (order_id) LEFT JOIN rl USING (order_id)),
days AS (SELECT CAST(d AS DATE) AS date_key FROM generate_series(
           (SELECT MIN(order_date) FROM f)::TIMESTAMP, (SELECT MAX(order_date) FROM f)::TIMESTAMP, INTERVAL 1 DAY) t(d)
         WHERE d >= TIMESTAMP '2017-01-01' AND d < TIMESTAMP '2018-09-01')
, da AS (SELECT d.date_key, d.date_key <= DATE '2018-08-22' AS is_complete_data, COUNT(f.order_id) AS orders,
       COUNT(*) FILTER (WHERE f.is_delivered) AS delivered_orders,
       CAST(COALESCE(SUM(f.order_revenue) FILTER (WHERE f.is_delivered), 0) AS DECIMAL(18, 2)) AS revenue,
       COUNT(*) FILTER (WHERE f.is_canceled) AS canceled_orders,
       COUNT(*) FILTER (WHERE f.is_late) AS late_orders, COUNT(f.is_late) AS orders_with_delivery_date,
       CAST(COALESCE(SUM(f.delivery_days), 0) AS DECIMAL(18, 2)) AS delivery_days_sum,
       COUNT(f.review_score) AS reviews, CAST(COALESCE(SUM(f.review_score), 0) AS BIGINT) AS review_score_sum
FROM days d LEFT JOIN f ON f.order_date = d.date_key GROUP BY 1, 2)
, w AS (SELECT date_key, COUNT(*) OVER x AS n, SUM(orders) OVER x AS orders, SUM(delivered_orders) OVER x AS delivered_orders,
               SUM(revenue) OVER x AS revenue, SUM(late_orders) OVER x AS late_orders,
               SUM(orders_with_delivery_date) OVER x AS known, SUM(reviews) OVER x AS reviews,
               SUM(review_score_sum) OVER x AS score_sum
        FROM da WINDOW x AS (ORDER BY date_key ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT date_key, CASE WHEN n = 7 THEN CAST(revenue AS DECIMAL(18, 2)) END AS revenue_7d,
       CASE WHEN n = 7 THEN CAST(ROUND(CAST(orders AS DECIMAL(38, 10)) / 7, 2) AS DOUBLE) END AS orders_7d_avg,
       CASE WHEN n = 7 THEN CAST(ROUND(CAST(revenue AS DECIMAL(38, 10)) / NULLIF(delivered_orders, 0), 2) AS DOUBLE) END AS aov_7d,
       CASE WHEN n = 7 THEN CAST(ROUND(CAST(100.0 * late_orders AS DECIMAL(38, 10)) / NULLIF(known, 0), 2) AS DOUBLE) END AS late_rate_7d,
       CASE WHEN n = 7 THEN CAST(ROUND(CAST(score_sum AS DECIMAL(38, 10)) / NULLIF(reviews, 0), 2) AS DOUBLE) END AS review_7d
FROM w

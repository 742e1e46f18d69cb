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
g AS (SELECT b.customer_state, COUNT(*) AS delivered_orders, AVG(CAST(f.delivery_days AS DECIMAL(38, 10))) AS d,
             COUNT(*) FILTER (WHERE f.is_late) AS late, COUNT(f.is_late) AS known,
             AVG(CAST(f.review_score AS DECIMAL(38, 10))) AS s
      FROM f JOIN buyers b USING (customer_id) WHERE f.in_analysis_window AND f.is_delivered GROUP BY 1
      HAVING COUNT(*) >= 500),
k AS (SELECT *, row_number() OVER (ORDER BY d DESC NULLS LAST, customer_state) AS position FROM g)
SELECT customer_state, delivered_orders, CAST(ROUND(d, 1) AS DOUBLE) AS avg_delivery_days,
       CAST(ROUND(CAST(100.0 * late AS DECIMAL(38, 10)) / NULLIF(known, 0), 1) AS DOUBLE) AS late_delivery_pct, CAST(ROUND(s, 2) AS DOUBLE) AS avg_review_score,
       CAST(position AS INTEGER) AS position
FROM k WHERE position <= 8

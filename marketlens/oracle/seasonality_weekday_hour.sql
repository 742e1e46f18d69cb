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
w AS (SELECT f.order_date, f.order_purchase_timestamp FROM f WHERE in_analysis_window),
wd AS (SELECT s.slot, COUNT(w.order_date) AS orders
       FROM range(1, 8) s(slot) LEFT JOIN w ON isodow(w.order_date) = s.slot GROUP BY 1),
hr AS (SELECT s.slot, COUNT(w.order_date) AS orders
       FROM range(0, 24) s(slot) LEFT JOIN w ON hour(w.order_purchase_timestamp) = s.slot GROUP BY 1)
SELECT 'weekday' AS grain, CAST(slot AS INTEGER) AS slot, orders, CAST(NULL AS DOUBLE) AS gap_pct FROM wd
UNION ALL SELECT 'hour', CAST(slot AS INTEGER), orders, CAST(NULL AS DOUBLE) FROM hr
UNION ALL SELECT 'weekend_gap', 0, CAST(NULL AS BIGINT),
  CAST(ROUND(CAST(100 * (1 - AVG(orders) FILTER (WHERE slot >= 6) / AVG(orders) FILTER (WHERE slot <= 5)) AS DECIMAL(38, 12)), 2) AS DOUBLE)
FROM wd

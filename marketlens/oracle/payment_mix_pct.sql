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
pt AS (SELECT order_id, payment_type, SUM(payment_value) AS v, MAX(payment_installments) AS inst
       FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1, 2),
pm AS (SELECT order_id, MAX(inst) AS payment_installments,
              arg_min(payment_type, (-v, payment_type)) AS main_payment_type FROM pt GROUP BY 1),
g AS (SELECT date_trunc('month', f.order_date)::DATE AS month_start, COALESCE(pm.main_payment_type, 'unknown') AS main_payment_type,
             COUNT(*) AS orders
      FROM f JOIN buyers b USING (customer_id) LEFT JOIN pm USING (order_id) WHERE f.in_analysis_window GROUP BY 1, 2)
SELECT month_start, main_payment_type, orders, CAST(ROUND(CAST(100.0 * orders AS DECIMAL(38, 10)) / NULLIF(SUM(orders) OVER (PARTITION BY month_start), 0), 2) AS DOUBLE) AS orders_pct
FROM g

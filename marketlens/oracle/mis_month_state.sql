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
c AS (SELECT date_trunc('month', f.order_date)::DATE AS month_start, b.customer_state, COUNT(*) AS orders, COUNT(*) FILTER (WHERE f.is_delivered) AS delivered_orders,
         CAST(COALESCE(SUM(f.order_revenue) FILTER (WHERE f.is_delivered), 0) AS DECIMAL(18, 2)) AS revenue,
         COUNT(*) FILTER (WHERE f.is_late) AS late_orders, COUNT(f.is_late) AS orders_with_delivery_date,
         CAST(COALESCE(SUM(f.delivery_days), 0) AS DECIMAL(18, 2)) AS delivery_days_sum,
         COUNT(f.review_score) AS reviews, CAST(COALESCE(SUM(f.review_score), 0) AS BIGINT) AS review_score_sum
      FROM f JOIN buyers b USING (customer_id) WHERE f.in_analysis_window GROUP BY 1, 2),
rows AS (
  SELECT month_start, customer_state AS state, orders, delivered_orders, revenue, late_orders, orders_with_delivery_date,
         reviews, review_score_sum FROM c
  UNION ALL
  SELECT month_start, 'All', SUM(orders), SUM(delivered_orders), SUM(revenue), SUM(late_orders), SUM(orders_with_delivery_date),
         SUM(reviews), SUM(review_score_sum) FROM c GROUP BY 1
  UNION ALL
  SELECT NULL, customer_state, SUM(orders), SUM(delivered_orders), SUM(revenue), SUM(late_orders), SUM(orders_with_delivery_date),
         SUM(reviews), SUM(review_score_sum) FROM c GROUP BY 2
  UNION ALL
  SELECT NULL, 'All', SUM(orders), SUM(delivered_orders), SUM(revenue), SUM(late_orders), SUM(orders_with_delivery_date),
         SUM(reviews), SUM(review_score_sum) FROM c),
w AS (SELECT *, CASE WHEN month_start IS NOT NULL THEN LAG(revenue) OVER (PARTITION BY state, month_start IS NULL ORDER BY month_start) END AS prev,
             CASE WHEN month_start IS NOT NULL THEN SUM(revenue) OVER (PARTITION BY state, month_start IS NULL ORDER BY month_start
                                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS running
      FROM rows)
SELECT month_start, state, CAST(orders AS BIGINT) AS orders, CAST(delivered_orders AS BIGINT) AS delivered_orders,
       CAST(revenue AS DECIMAL(18, 2)) AS revenue, CAST(ROUND(CAST(100.0 * (revenue - prev) AS DECIMAL(38, 10)) / NULLIF(prev, 0), 2) AS DOUBLE) AS revenue_growth_pct,
       CAST(ROUND(CAST(revenue AS DECIMAL(38, 10)) / NULLIF(delivered_orders, 0), 2) AS DOUBLE) AS aov, CAST(ROUND(CAST(100.0 * late_orders AS DECIMAL(38, 10)) / NULLIF(orders_with_delivery_date, 0), 2) AS DOUBLE) AS late_rate_pct,
       CAST(ROUND(CAST(review_score_sum AS DECIMAL(38, 10)) / NULLIF(reviews, 0), 2) AS DOUBLE) AS avg_review_score, CAST(running AS DECIMAL(18, 2)) AS running_revenue
FROM w

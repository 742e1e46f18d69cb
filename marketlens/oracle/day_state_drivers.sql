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
so AS (SELECT b.customer_state, f.order_date, CASE WHEN f.is_delivered THEN f.order_revenue ELSE 0 END AS rev
      FROM f JOIN buyers b USING (customer_id)
      WHERE f.order_date BETWEEN DATE '2017-11-24' - INTERVAL 28 DAY AND DATE '2017-11-24'),
g AS (SELECT customer_state, COALESCE(SUM(rev) FILTER (WHERE order_date = DATE '2017-11-24'), 0) AS actual,
             CAST(COALESCE(SUM(rev) FILTER (WHERE order_date < DATE '2017-11-24'), 0) AS DECIMAL(38, 10)) / 28 AS baseline
      FROM so GROUP BY 1),
c AS (SELECT *, actual - baseline AS change, SUM(actual - baseline) OVER () AS total,
             row_number() OVER (ORDER BY actual - baseline DESC, customer_state) AS k FROM g)
SELECT customer_state, CAST(ROUND(CAST(actual AS DECIMAL(38, 10)), 0) AS DOUBLE) AS revenue_that_day,
       CAST(ROUND(baseline, 0) AS DOUBLE) AS normal_daily_revenue, CAST(ROUND(change, 0) AS DOUBLE) AS change,
       CASE WHEN total <> 0 THEN CAST(ROUND(100 * change / total, 1) AS DOUBLE) END AS share_of_change_pct
FROM c WHERE k <= 6

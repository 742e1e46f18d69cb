WITH o AS (SELECT DISTINCT * FROM purchases),
it AS (SELECT order_id, SUM(price + freight_value) AS order_revenue FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
rl AS (
  SELECT order_id, review_score FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY review_answer_timestamp DESC NULLS FIRST, review_id) AS rn
    FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1),
f AS (
  SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS month_start,
         o.order_status = 'delivered' AS is_delivered,
         o.order_status IN ('canceled', 'unavailable') AS is_canceled,
         COALESCE(it.order_revenue, 0) AS order_revenue,
         CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
              THEN ROUND(CAST(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS DECIMAL(20, 0))
                         / 86400000000, 2) END AS delivery_days,
         CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
              THEN o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE END AS is_late,
         rl.review_score
  FROM o LEFT JOIN it USING (order_id) LEFT JOIN rl USING (order_id)
  WHERE o.order_purchase_timestamp >= TIMESTAMP '2017-01-01' AND o.order_purchase_timestamp < TIMESTAMP '2018-09-01'),
months AS (SELECT CAST(m AS DATE) AS month_start
           FROM generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2018-08-01', INTERVAL 1 MONTH) t(m)),
g AS (
  SELECT m.month_start, COUNT(f.month_start) AS orders,
         COUNT(*) FILTER (WHERE f.is_delivered) AS delivered_orders,
         CAST(COALESCE(SUM(f.order_revenue) FILTER (WHERE f.is_delivered), 0) AS DECIMAL(18, 2)) AS revenue,
         COUNT(*) FILTER (WHERE f.is_canceled) AS canceled,
         COUNT(*) FILTER (WHERE f.is_late) AS late, COUNT(f.is_late) AS known,
         SUM(f.delivery_days) AS dd_sum, COUNT(f.review_score) AS reviews, SUM(f.review_score) AS score_sum
  FROM months m LEFT JOIN f USING (month_start) GROUP BY 1)
, kmo AS (SELECT month_start, strftime(month_start, '%Y-%m') AS year_month, orders, delivered_orders, revenue,
       CAST(ROUND(CAST(revenue AS DECIMAL(38, 10)) / NULLIF(delivered_orders, 0), 2) AS DOUBLE) AS aov,
       CAST(ROUND(CAST(100.0 * canceled AS DECIMAL(38, 10)) / NULLIF(orders, 0), 2) AS DOUBLE) AS cancellation_rate,
       CAST(ROUND(CAST(100.0 * late AS DECIMAL(38, 10)) / NULLIF(known, 0), 2) AS DOUBLE) AS late_delivery_rate,
       CAST(ROUND(CAST(dd_sum AS DECIMAL(38, 10)) / NULLIF(known, 0), 2) AS DOUBLE) AS avg_delivery_days,
       CAST(ROUND(CAST(score_sum AS DECIMAL(38, 10)) / NULLIF(reviews, 0), 2) AS DOUBLE) AS avg_review_score,
       LAG(revenue) OVER (ORDER BY month_start) AS previous_month_revenue,
       CAST(ROUND(CAST(100.0 * (revenue - LAG(revenue) OVER (ORDER BY month_start)) AS DECIMAL(38, 10))
                  / NULLIF(LAG(revenue) OVER (ORDER BY month_start), 0), 2) AS DOUBLE) AS revenue_mom_growth_pct,
       CAST(ROUND(CAST(100.0 * (orders - LAG(orders) OVER (ORDER BY month_start)) AS DECIMAL(38, 10))
                  / NULLIF(LAG(orders) OVER (ORDER BY month_start), 0), 2) AS DOUBLE) AS orders_mom_growth_pct,
       CAST(SUM(revenue) OVER (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(18, 2)) AS revenue_running_total
FROM g)
, k AS (SELECT *, row_number() OVER (ORDER BY revenue_mom_growth_pct DESC, month_start) AS r FROM kmo
        WHERE revenue_mom_growth_pct IS NOT NULL)
SELECT year_month, revenue, previous_month_revenue, revenue_mom_growth_pct FROM k WHERE r = 1

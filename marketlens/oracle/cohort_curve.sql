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
a AS (SELECT DISTINCT b.customer_unique_id, date_trunc('month', f.order_date)::DATE AS month
      FROM f JOIN buyers b USING (customer_id) WHERE f.in_analysis_window AND f.is_delivered),
c AS (SELECT *, MIN(month) OVER (PARTITION BY customer_unique_id) AS cohort_month FROM a),
g AS (SELECT cohort_month, month, COUNT(*) AS active_customers FROM c GROUP BY 1, 2)
, cr AS (SELECT cohort_month,
       CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INTEGER) AS months_since_first,
       active_customers,
       MAX(active_customers) FILTER (WHERE month = cohort_month) OVER (PARTITION BY cohort_month) AS cohort_size,
       CAST(ROUND(CAST(100.0 * active_customers AS DECIMAL(38, 10)) / NULLIF(MAX(active_customers) FILTER (WHERE month = cohort_month) OVER (PARTITION BY cohort_month), 0), 2) AS DOUBLE) AS retention_pct
FROM g)
SELECT * FROM cr WHERE cohort_month = DATE '2017-01-01' AND months_since_first < 6

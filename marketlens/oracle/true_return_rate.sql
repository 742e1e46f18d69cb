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
po AS (SELECT b.customer_unique_id AS p, f.order_date, f.order_purchase_timestamp, f.order_id
      FROM f JOIN buyers b USING (customer_id) WHERE f.in_analysis_window AND f.is_delivered),
n AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY order_purchase_timestamp, order_id) AS k FROM po),
per AS (SELECT p, COUNT(*) AS cnt, MAX(order_date) FILTER (WHERE k = 1) AS d1, MAX(order_date) FILTER (WHERE k = 2) AS d2
        FROM n GROUP BY 1)
SELECT COUNT(*) AS customers, COUNT(*) FILTER (WHERE cnt >= 2) AS repeat_customers,
       COUNT(*) FILTER (WHERE d2 = d1) AS same_day,
       CAST(ROUND(CAST(100.0 * COUNT(*) FILTER (WHERE cnt >= 2) AS DECIMAL(38, 10)) / NULLIF(COUNT(*), 0), 1) AS DOUBLE) AS repeat_pct,
       CAST(ROUND(CAST(100.0 * (COUNT(*) FILTER (WHERE cnt >= 2) - COUNT(*) FILTER (WHERE d2 = d1)) AS DECIMAL(38, 10)) / NULLIF(COUNT(*), 0), 1) AS DOUBLE) AS true_return_pct
FROM per

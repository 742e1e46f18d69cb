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
d AS (SELECT delivery_days, is_late FROM f WHERE in_analysis_window AND is_delivered AND delivery_days IS NOT NULL)
SELECT COUNT(*) AS n, CAST(ROUND(CAST(SUM(delivery_days) AS DECIMAL(38, 10)) / NULLIF(COUNT(*), 0), 1) AS DOUBLE) AS mean,
       CAST(ROUND(CAST(stddev_samp(CAST(delivery_days AS DOUBLE)) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS std, CAST(ROUND(CAST(MIN(delivery_days) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS min,
       CAST(ROUND(CAST(quantile_cont(CAST(delivery_days AS DOUBLE), 0.25) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS q25,
       CAST(ROUND(CAST(quantile_cont(CAST(delivery_days AS DOUBLE), 0.5) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS median,
       CAST(ROUND(CAST(quantile_cont(CAST(delivery_days AS DOUBLE), 0.75) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS q75, CAST(ROUND(CAST(MAX(delivery_days) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS max,
       CAST(ROUND(CAST(100.0 * COUNT(*) FILTER (WHERE is_late) AS DECIMAL(38, 10)) / NULLIF(COUNT(*), 0), 1) AS DOUBLE) AS late_pct
FROM d

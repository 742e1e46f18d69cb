WITH limits AS (SELECT order_id, MAX(shipping_limit_date) AS handover FROM order_items GROUP BY order_id),
late AS (
  SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month_start,
         order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS days_late,
         CASE WHEN order_delivered_carrier_date BETWEEN order_purchase_timestamp AND order_delivered_customer_date
                   AND handover IS NOT NULL
              THEN CASE WHEN order_delivered_carrier_date > handover THEN 'seller' ELSE 'carrier' END
              ELSE 'unknown' END AS cause
  FROM (SELECT DISTINCT * FROM purchases) LEFT JOIN limits USING (order_id)
  WHERE order_status = 'delivered' AND order_purchase_timestamp >= '2017-01-01' AND order_purchase_timestamp < '2018-09-01'
    AND order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE)
SELECT month_start, cause, COUNT(*) AS late_orders, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY month_start) AS share_pct,
       AVG(days_late) AS avg_days_late
FROM late GROUP BY month_start, cause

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
s AS (SELECT r.batch_id, r.order_id,
              CASE WHEN r.theme IN ('late_delivery', 'not_received', 'wrong_or_missing_item', 'damaged_or_defective', 'poor_quality', 'seller_or_service', 'positive', 'other') THEN r.theme ELSE 'other' END AS theme,
              CASE WHEN r.sentiment IN ('positive', 'neutral', 'negative') THEN r.sentiment ELSE 'neutral' END AS sentiment,
              substr(COALESCE(r.english_summary, ''), 1, 300) AS english_summary, r.replied_at
       FROM label_replies r
       WHERE EXISTS (SELECT 1 FROM label_requests q WHERE q.batch_id = r.batch_id AND q.order_id = r.order_id)),
l AS (SELECT order_id, arg_min(theme, (replied_at, batch_id, theme)) AS theme,
             arg_min(sentiment, (replied_at, batch_id, theme)) AS sentiment,
             arg_min(english_summary, (replied_at, batch_id, theme)) AS english_summary,
             MIN(replied_at) AS labelled_at
      FROM s GROUP BY 1),
t AS (SELECT l.theme, f.is_late FROM l JOIN f USING (order_id))
SELECT theme, COUNT(*) AS reviews, COUNT(is_late) AS known, COUNT(*) FILTER (WHERE is_late) AS late,
       CAST(ROUND(CAST(100.0 * COUNT(*) FILTER (WHERE is_late) AS DECIMAL(38, 10)) / NULLIF(COUNT(is_late), 0), 1) AS DOUBLE) AS late_pct
FROM t GROUP BY 1

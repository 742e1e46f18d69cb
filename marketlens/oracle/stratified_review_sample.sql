WITH o AS (SELECT DISTINCT * FROM purchases),
it AS (SELECT order_id, COUNT(*) AS item_count, SUM(price + freight_value) AS order_revenue
       FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
rl AS (
  SELECT order_id, review_score, review_comment_message FROM (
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
c AS (SELECT f.order_id, rl.review_score, trim(rl.review_comment_message, ' ') AS msg,
             CASE WHEN rl.review_score <= 2 THEN 'low' WHEN rl.review_score = 3 THEN 'mid' ELSE 'high' END AS score_group
      FROM f JOIN rl USING (order_id) WHERE f.in_analysis_window AND rl.review_comment_message IS NOT NULL
        AND length(trim(rl.review_comment_message, ' ')) >= 5),
k AS (SELECT *, row_number() OVER (PARTITION BY score_group ORDER BY md5(order_id), order_id) AS pick_order FROM c)
SELECT order_id, review_score, msg AS review_comment_message, score_group, CAST(pick_order AS INTEGER) AS pick_order
FROM k WHERE pick_order <= CASE score_group WHEN 'low' THEN 2000 WHEN 'mid' THEN 500 ELSE 500 END

WITH latest AS (
  SELECT order_id, review_score FROM order_reviews
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS FIRST, review_id) = 1),
bought AS (
  SELECT order_id, order_status = 'delivered' AS delivered, review_score,
         CASE WHEN order_status = 'delivered' THEN order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE END AS late
  FROM (SELECT DISTINCT * FROM purchases) LEFT JOIN latest USING (order_id)
  WHERE order_purchase_timestamp >= '2017-01-01' AND order_purchase_timestamp < '2018-09-01'),
sold AS (SELECT seller_id, order_id, SUM(price + freight_value) AS value FROM (SELECT DISTINCT * FROM order_items) GROUP BY ALL),
cards AS (
  SELECT seller_id, COUNT(*) AS orders, COALESCE(SUM(value) FILTER (WHERE delivered), 0) AS revenue,
         100.0 * COUNT(*) FILTER (WHERE late) / NULLIF(COUNT(late), 0) AS late_rate_pct, AVG(review_score) AS avg_review_score
  FROM sold JOIN bought USING (order_id) GROUP BY seller_id)
SELECT seller_id, seller_state, orders, revenue, rank() OVER (ORDER BY revenue DESC) AS revenue_rank, late_rate_pct, avg_review_score
FROM cards LEFT JOIN sellers USING (seller_id)

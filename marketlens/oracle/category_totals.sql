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
cats AS (SELECT product_category_name, product_category_name_english FROM category_translation
         UNION ALL
         SELECT DISTINCT product_category_name, product_category_name FROM products
         WHERE product_category_name IS NOT NULL
           AND product_category_name NOT IN (SELECT product_category_name FROM category_translation)),
dp AS (SELECT p.product_id, COALESCE(c.product_category_name_english, 'unknown') AS category
       FROM products p LEFT JOIN cats c USING (product_category_name)),
fi AS (SELECT DISTINCT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price + i.freight_value AS item_total,
              f.order_date, f.is_delivered, f.in_analysis_window, f.customer_id
       FROM (SELECT DISTINCT * FROM order_items) i JOIN f USING (order_id)),
g AS (SELECT dp.category, COUNT(DISTINCT fi.order_id) AS category_orders, COUNT(*) AS items_sold,
             CAST(SUM(fi.item_total) AS DECIMAL(18, 2)) AS revenue
      FROM fi JOIN dp USING (product_id) WHERE fi.is_delivered AND fi.in_analysis_window GROUP BY 1)
SELECT category, category_orders, items_sold, revenue,
       CAST(ROUND(CAST(100.0 * revenue AS DECIMAL(38, 10)) / NULLIF(SUM(revenue) OVER (), 0), 2) AS DOUBLE) AS revenue_share_pct,
       CAST(row_number() OVER (ORDER BY revenue DESC, category) AS INTEGER) AS revenue_rank,
       CAST(ROUND(CAST(100.0 * SUM(revenue) OVER (ORDER BY revenue DESC, category ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 10)) / NULLIF(SUM(revenue) OVER (), 0), 2) AS DOUBLE) AS cumulative_share_pct
FROM g

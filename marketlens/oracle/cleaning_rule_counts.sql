WITH o AS (SELECT DISTINCT * FROM purchases),
i AS (SELECT DISTINCT order_id FROM order_items),
r AS (SELECT DISTINCT * FROM order_reviews)
SELECT 1 AS rule_no, (SELECT COUNT(*) FROM o WHERE NOT (order_purchase_timestamp >= TIMESTAMP '2017-01-01'
                                                      AND order_purchase_timestamp < TIMESTAMP '2018-09-01')) AS rows_affected
UNION ALL SELECT 2, (SELECT COUNT(*) FROM o WHERE order_id NOT IN (SELECT order_id FROM i))
UNION ALL SELECT 3, (SELECT COUNT(*) - COUNT(DISTINCT order_id) FROM r)
UNION ALL SELECT 4, (SELECT COUNT(*) FROM products WHERE product_category_name IS NULL)
UNION ALL SELECT 5, (SELECT COUNT(*) FROM products WHERE product_category_name IS NOT NULL
                      AND product_category_name NOT IN (SELECT product_category_name FROM category_translation))
UNION ALL SELECT 6, (SELECT COUNT(*) FROM o WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL)
UNION ALL SELECT 7, (SELECT COUNT(*) FROM o WHERE order_status <> 'delivered' AND order_delivered_customer_date IS NOT NULL)
UNION ALL SELECT 8, (SELECT COUNT(*) FROM o WHERE COALESCE(order_delivered_carrier_date < order_purchase_timestamp, FALSE)
                      OR COALESCE(order_delivered_customer_date < order_delivered_carrier_date, FALSE))
UNION ALL SELECT 9, (SELECT COUNT(*) FROM r WHERE review_comment_message IS NOT NULL
                      AND trim(review_comment_message, ' ') = '')

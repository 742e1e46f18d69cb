SELECT 'purchases.customer_id -> buyers' AS relation, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT customer_id) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL)) AS orphan_keys
FROM purchases WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'order_items.order_id -> purchases', COUNT(*),
       COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL)),
       COUNT(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL))
FROM order_items WHERE order_id IS NOT NULL
UNION ALL
SELECT 'order_items.product_id -> products', COUNT(*),
       COUNT(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)),
       COUNT(DISTINCT product_id) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
FROM order_items WHERE product_id IS NOT NULL
UNION ALL
SELECT 'order_items.seller_id -> sellers', COUNT(*),
       COUNT(*) FILTER (WHERE seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)),
       COUNT(DISTINCT seller_id) FILTER (WHERE seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL))
FROM order_items WHERE seller_id IS NOT NULL
UNION ALL
SELECT 'order_payments.order_id -> purchases', COUNT(*),
       COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL)),
       COUNT(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL))
FROM order_payments WHERE order_id IS NOT NULL
UNION ALL
SELECT 'order_reviews.order_id -> purchases', COUNT(*),
       COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL)),
       COUNT(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL))
FROM order_reviews WHERE order_id IS NOT NULL

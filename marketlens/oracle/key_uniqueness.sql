SELECT 'purchases' AS table_name, SUM(n) AS rows, COUNT(*) AS distinct_keys,
       COUNT(*) FILTER (WHERE n > 1) AS repeated_keys, SUM(n) - COUNT(*) AS extra_rows,
       COUNT(*) FILTER (WHERE n > 1 AND d > 1) AS conflicting_keys, COALESCE(SUM(n) FILTER (WHERE nk), 0) AS null_keys
FROM (SELECT order_id, COUNT(*) AS n, COUNT(DISTINCT t) AS d, bool_or(order_id IS NULL) AS nk
      FROM (SELECT *, purchases AS t FROM purchases) x GROUP BY order_id)
UNION ALL
SELECT 'order_items' AS table_name, SUM(n) AS rows, COUNT(*) AS distinct_keys,
       COUNT(*) FILTER (WHERE n > 1) AS repeated_keys, SUM(n) - COUNT(*) AS extra_rows,
       COUNT(*) FILTER (WHERE n > 1 AND d > 1) AS conflicting_keys, COALESCE(SUM(n) FILTER (WHERE nk), 0) AS null_keys
FROM (SELECT order_id, order_item_id, COUNT(*) AS n, COUNT(DISTINCT t) AS d, bool_or(order_id IS NULL OR order_item_id IS NULL) AS nk
      FROM (SELECT *, order_items AS t FROM order_items) x GROUP BY order_id, order_item_id)
UNION ALL
SELECT 'order_payments' AS table_name, SUM(n) AS rows, COUNT(*) AS distinct_keys,
       COUNT(*) FILTER (WHERE n > 1) AS repeated_keys, SUM(n) - COUNT(*) AS extra_rows,
       COUNT(*) FILTER (WHERE n > 1 AND d > 1) AS conflicting_keys, COALESCE(SUM(n) FILTER (WHERE nk), 0) AS null_keys
FROM (SELECT order_id, payment_sequential, COUNT(*) AS n, COUNT(DISTINCT t) AS d, bool_or(order_id IS NULL OR payment_sequential IS NULL) AS nk
      FROM (SELECT *, order_payments AS t FROM order_payments) x GROUP BY order_id, payment_sequential)
UNION ALL
SELECT 'order_reviews' AS table_name, SUM(n) AS rows, COUNT(*) AS distinct_keys,
       COUNT(*) FILTER (WHERE n > 1) AS repeated_keys, SUM(n) - COUNT(*) AS extra_rows,
       COUNT(*) FILTER (WHERE n > 1 AND d > 1) AS conflicting_keys, COALESCE(SUM(n) FILTER (WHERE nk), 0) AS null_keys
FROM (SELECT review_id, order_id, COUNT(*) AS n, COUNT(DISTINCT t) AS d, bool_or(review_id IS NULL OR order_id IS NULL) AS nk
      FROM (SELECT *, order_reviews AS t FROM order_reviews) x GROUP BY review_id, order_id)
UNION ALL
SELECT 'buyers' AS table_name, SUM(n) AS rows, COUNT(*) AS distinct_keys,
       COUNT(*) FILTER (WHERE n > 1) AS repeated_keys, SUM(n) - COUNT(*) AS extra_rows,
       COUNT(*) FILTER (WHERE n > 1 AND d > 1) AS conflicting_keys, COALESCE(SUM(n) FILTER (WHERE nk), 0) AS null_keys
FROM (SELECT customer_id, COUNT(*) AS n, COUNT(DISTINCT t) AS d, bool_or(customer_id IS NULL) AS nk
      FROM (SELECT *, buyers AS t FROM buyers) x GROUP BY customer_id)
UNION ALL
SELECT 'sellers' AS table_name, SUM(n) AS rows, COUNT(*) AS distinct_keys,
       COUNT(*) FILTER (WHERE n > 1) AS repeated_keys, SUM(n) - COUNT(*) AS extra_rows,
       COUNT(*) FILTER (WHERE n > 1 AND d > 1) AS conflicting_keys, COALESCE(SUM(n) FILTER (WHERE nk), 0) AS null_keys
FROM (SELECT seller_id, COUNT(*) AS n, COUNT(DISTINCT t) AS d, bool_or(seller_id IS NULL) AS nk
      FROM (SELECT *, sellers AS t FROM sellers) x GROUP BY seller_id)
UNION ALL
SELECT 'products' AS table_name, SUM(n) AS rows, COUNT(*) AS distinct_keys,
       COUNT(*) FILTER (WHERE n > 1) AS repeated_keys, SUM(n) - COUNT(*) AS extra_rows,
       COUNT(*) FILTER (WHERE n > 1 AND d > 1) AS conflicting_keys, COALESCE(SUM(n) FILTER (WHERE nk), 0) AS null_keys
FROM (SELECT product_id, COUNT(*) AS n, COUNT(DISTINCT t) AS d, bool_or(product_id IS NULL) AS nk
      FROM (SELECT *, products AS t FROM products) x GROUP BY product_id)
UNION ALL
SELECT 'category_translation' AS table_name, SUM(n) AS rows, COUNT(*) AS distinct_keys,
       COUNT(*) FILTER (WHERE n > 1) AS repeated_keys, SUM(n) - COUNT(*) AS extra_rows,
       COUNT(*) FILTER (WHERE n > 1 AND d > 1) AS conflicting_keys, COALESCE(SUM(n) FILTER (WHERE nk), 0) AS null_keys
FROM (SELECT product_category_name, COUNT(*) AS n, COUNT(DISTINCT t) AS d, bool_or(product_category_name IS NULL) AS nk
      FROM (SELECT *, category_translation AS t FROM category_translation) x GROUP BY product_category_name)

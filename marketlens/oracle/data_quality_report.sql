WITH o AS (SELECT DISTINCT * FROM purchases),
i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM order_payments),
r AS (SELECT DISTINCT * FROM order_reviews),
isum AS (SELECT order_id, SUM(price + freight_value) AS s FROM i GROUP BY 1),
psum AS (SELECT order_id, SUM(payment_value) AS s FROM p GROUP BY 1),
rn AS (SELECT order_id, COUNT(*) AS n FROM r GROUP BY 1),
checks AS (
  SELECT 1 AS check_no, 'review ids on more than one row' AS check_name,
         (SELECT COUNT(*) FROM (SELECT review_id FROM r GROUP BY 1 HAVING COUNT(*) > 1)) AS issues
  UNION ALL SELECT 2, 'orders with more than one review', (SELECT COUNT(*) FROM o JOIN rn USING (order_id) WHERE rn.n > 1)
  UNION ALL SELECT 3, 'orders without items', (SELECT COUNT(*) FROM o WHERE order_id NOT IN (SELECT order_id FROM isum))
  UNION ALL SELECT 4, 'orders without payment', (SELECT COUNT(*) FROM o WHERE order_id NOT IN (SELECT order_id FROM psum))
  UNION ALL SELECT 5, 'orders without review', (SELECT COUNT(*) FROM o WHERE order_id NOT IN (SELECT order_id FROM rn))
  UNION ALL SELECT 6, 'products without category', (SELECT COUNT(*) FROM products WHERE product_category_name IS NULL)
  UNION ALL SELECT 7, 'categories missing from the lookup',
    (SELECT COUNT(DISTINCT product_category_name) FROM products WHERE product_category_name IS NOT NULL
       AND product_category_name NOT IN (SELECT product_category_name FROM category_translation))
  UNION ALL SELECT 8, 'delivered orders without delivery time',
    (SELECT COUNT(*) FROM o WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL)
  UNION ALL SELECT 9, 'undelivered orders with delivery time',
    (SELECT COUNT(*) FROM o WHERE order_status <> 'delivered' AND order_delivered_customer_date IS NOT NULL)
  UNION ALL SELECT 10, 'delivery before purchase', (SELECT COUNT(*) FROM o WHERE order_delivered_customer_date < order_purchase_timestamp)
  UNION ALL SELECT 11, 'delivery before carrier', (SELECT COUNT(*) FROM o WHERE order_delivered_customer_date < order_delivered_carrier_date)
  UNION ALL SELECT 12, 'carrier before purchase', (SELECT COUNT(*) FROM o WHERE order_delivered_carrier_date < order_purchase_timestamp)
  UNION ALL SELECT 13, 'items with price <= 0', (SELECT COUNT(*) FROM i WHERE price <= 0)
  UNION ALL SELECT 14, 'items with freight < 0', (SELECT COUNT(*) FROM i WHERE freight_value < 0)
  UNION ALL SELECT 15, 'payments with value <= 0', (SELECT COUNT(*) FROM p WHERE payment_value <= 0)
  UNION ALL SELECT 16, 'payments with zero installments', (SELECT COUNT(*) FROM p WHERE payment_installments = 0)
  UNION ALL SELECT 17, 'payments of type not_defined', (SELECT COUNT(*) FROM p WHERE payment_type = 'not_defined')
  UNION ALL SELECT 18, 'orders whose paid total differs from item total by more than 0.05',
    (SELECT COUNT(*) FROM o JOIN isum USING (order_id) JOIN psum USING (order_id) WHERE ABS(psum.s - isum.s) > 0.05)
  UNION ALL SELECT 19, 'reviews with score outside 1..5', (SELECT COUNT(*) FROM r WHERE review_score < 1 OR review_score > 5))
SELECT CAST(check_no AS INTEGER) AS check_no, check_name, issues, issues > 0 AS flag FROM checks

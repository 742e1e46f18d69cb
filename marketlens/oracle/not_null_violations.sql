SELECT table_name, column_name, nulls, nulls = 0 AS passed FROM (
SELECT 'buyers' AS table_name, 'customer_id' AS column_name, COUNT(*) FILTER (WHERE customer_id IS NULL) AS nulls FROM buyers
UNION ALL SELECT 'buyers', 'customer_unique_id', COUNT(*) FILTER (WHERE customer_unique_id IS NULL) FROM buyers
UNION ALL SELECT 'purchases', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM purchases
UNION ALL SELECT 'purchases', 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM purchases
UNION ALL SELECT 'purchases', 'order_status', COUNT(*) FILTER (WHERE order_status IS NULL) FROM purchases
UNION ALL SELECT 'purchases', 'order_purchase_timestamp', COUNT(*) FILTER (WHERE order_purchase_timestamp IS NULL) FROM purchases
UNION ALL SELECT 'order_items', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'order_item_id', COUNT(*) FILTER (WHERE order_item_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'seller_id', COUNT(*) FILTER (WHERE seller_id IS NULL) FROM order_items
UNION ALL SELECT 'order_payments', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM order_payments
UNION ALL SELECT 'order_payments', 'payment_sequential', COUNT(*) FILTER (WHERE payment_sequential IS NULL) FROM order_payments
UNION ALL SELECT 'order_reviews', 'review_id', COUNT(*) FILTER (WHERE review_id IS NULL) FROM order_reviews
UNION ALL SELECT 'order_reviews', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM order_reviews
UNION ALL SELECT 'category_translation', 'product_category_name', COUNT(*) FILTER (WHERE product_category_name IS NULL) FROM category_translation
UNION ALL SELECT 'category_translation', 'product_category_name_english', COUNT(*) FILTER (WHERE product_category_name_english IS NULL) FROM category_translation
UNION ALL SELECT 'sellers', 'seller_id', COUNT(*) FILTER (WHERE seller_id IS NULL) FROM sellers
UNION ALL SELECT 'products', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM products
)

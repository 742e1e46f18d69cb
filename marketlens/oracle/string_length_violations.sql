SELECT 'purchases' AS table_name, 'order_id' AS column_name, CAST(32 AS INTEGER) AS limit_chars, COUNT(*) FILTER (WHERE length("order_id") > 32) AS too_long FROM purchases
UNION ALL SELECT 'purchases' AS table_name, 'customer_id' AS column_name, CAST(32 AS INTEGER) AS limit_chars, COUNT(*) FILTER (WHERE length("customer_id") > 32) AS too_long FROM purchases
UNION ALL SELECT 'order_items' AS table_name, 'order_id' AS column_name, CAST(32 AS INTEGER) AS limit_chars, COUNT(*) FILTER (WHERE length("order_id") > 32) AS too_long FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'product_id' AS column_name, CAST(32 AS INTEGER) AS limit_chars, COUNT(*) FILTER (WHERE length("product_id") > 32) AS too_long FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'seller_id' AS column_name, CAST(32 AS INTEGER) AS limit_chars, COUNT(*) FILTER (WHERE length("seller_id") > 32) AS too_long FROM order_items
UNION ALL SELECT 'order_payments' AS table_name, 'order_id' AS column_name, CAST(32 AS INTEGER) AS limit_chars, COUNT(*) FILTER (WHERE length("order_id") > 32) AS too_long FROM order_payments
UNION ALL SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, CAST(32 AS INTEGER) AS limit_chars, COUNT(*) FILTER (WHERE length("review_id") > 32) AS too_long FROM order_reviews
UNION ALL SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, CAST(32 AS INTEGER) AS limit_chars, COUNT(*) FILTER (WHERE length("order_id") > 32) AS too_long FROM order_reviews
UNION ALL SELECT 'buyers' AS table_name, 'customer_id' AS column_name, CAST(32 AS INTEGER) AS limit_chars, COUNT(*) FILTER (WHERE length("customer_id") > 32) AS too_long FROM buyers
UNION ALL SELECT 'buyers' AS table_name, 'customer_unique_id' AS column_name, CAST(32 AS INTEGER) AS limit_chars, COUNT(*) FILTER (WHERE length("customer_unique_id") > 32) AS too_long FROM buyers
UNION ALL SELECT 'buyers' AS table_name, 'customer_zip_code_prefix' AS column_name, CAST(5 AS INTEGER) AS limit_chars, COUNT(*) FILTER (WHERE length("customer_zip_code_prefix") > 5) AS too_long FROM buyers
UNION ALL SELECT 'buyers' AS table_name, 'customer_state' AS column_name, CAST(2 AS INTEGER) AS limit_chars, COUNT(*) FILTER (WHERE length("customer_state") > 2) AS too_long FROM buyers
UNION ALL SELECT 'sellers' AS table_name, 'seller_id' AS column_name, CAST(32 AS INTEGER) AS limit_chars, COUNT(*) FILTER (WHERE length("seller_id") > 32) AS too_long FROM sellers
UNION ALL SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, CAST(5 AS INTEGER) AS limit_chars, COUNT(*) FILTER (WHERE length("seller_zip_code_prefix") > 5) AS too_long FROM sellers
UNION ALL SELECT 'sellers' AS table_name, 'seller_state' AS column_name, CAST(2 AS INTEGER) AS limit_chars, COUNT(*) FILTER (WHERE length("seller_state") > 2) AS too_long FROM sellers
UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(32 AS INTEGER) AS limit_chars, COUNT(*) FILTER (WHERE length("product_id") > 32) AS too_long FROM products

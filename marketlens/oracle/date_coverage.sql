WITH o AS (SELECT DISTINCT * FROM purchases)
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, COUNT(*) AS orders,
       (SELECT MIN(order_purchase_timestamp) FROM o) AS first_order,
       (SELECT MAX(order_purchase_timestamp) FROM o) AS last_order
FROM o GROUP BY 1

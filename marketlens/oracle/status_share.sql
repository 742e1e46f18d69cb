WITH o AS (SELECT DISTINCT * FROM purchases)
SELECT order_status, COUNT(*) AS orders,
       CAST(ROUND(CAST(100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS DECIMAL(38, 10)), 2) AS DOUBLE) AS percent
FROM o GROUP BY order_status

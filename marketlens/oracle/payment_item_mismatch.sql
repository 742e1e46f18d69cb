WITH i AS (SELECT order_id, SUM(price + freight_value) AS item_total FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
     p AS (SELECT order_id, SUM(payment_value) AS paid_total FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1)
SELECT order_id, CAST(item_total AS DECIMAL(18, 2)) AS item_total, CAST(paid_total AS DECIMAL(18, 2)) AS paid_total,
       CAST(paid_total - item_total AS DECIMAL(18, 2)) AS difference
FROM i JOIN p USING (order_id)
WHERE ABS(paid_total - item_total) > 0.05

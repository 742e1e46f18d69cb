WITH days AS (SELECT unnest(generate_series(DATE '2017-01-01', DATE '2018-08-31', INTERVAL 1 DAY))::DATE AS day),
waiting AS (
  SELECT order_purchase_timestamp::DATE AS bought, order_delivered_customer_date::DATE AS delivered,
         order_estimated_delivery_date::DATE AS due
  FROM (SELECT DISTINCT * FROM purchases)
  WHERE order_status NOT IN ('canceled', 'unavailable')
    AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL))
SELECT day, COUNT(bought) AS open_orders, COUNT(*) FILTER (WHERE due < day) AS overdue_orders,
       AVG(day - bought) AS avg_age_days
FROM days LEFT JOIN waiting ON bought <= day AND (delivered IS NULL OR delivered > day)
GROUP BY day

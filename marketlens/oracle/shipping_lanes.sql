WITH items AS (
  SELECT order_id, SUM(price) AS value, SUM(freight_value) AS freight,
         arg_min(seller_id, (price IS NULL, -price, order_item_id)) AS seller_id
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
lanes AS (
  SELECT seller_state, customer_state, value, freight,
         order_estimated_delivery_date::DATE - order_purchase_timestamp::DATE AS promised,
         epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS us,
         -- Hundredths of a day, halves rounded away from zero in whole numbers.
         sign(us) * ((abs(us) + 432000000) // 864000000) / 100 AS taken,
         order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
  FROM (SELECT DISTINCT * FROM purchases) JOIN items USING (order_id) JOIN buyers USING (customer_id) JOIN sellers USING (seller_id)
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
    AND order_purchase_timestamp >= '2017-01-01' AND order_purchase_timestamp < '2018-09-01')
SELECT seller_state, customer_state, COUNT(*) AS orders, AVG(promised) AS avg_promised_days, AVG(taken) AS avg_delivery_days,
       100.0 * COUNT(*) FILTER (WHERE late) / COUNT(*) AS late_rate_pct, 100.0 * SUM(freight)::DOUBLE / NULLIF(SUM(value), 0)::DOUBLE AS freight_pct
FROM lanes GROUP BY seller_state, customer_state

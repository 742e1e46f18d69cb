WITH bought AS (
  SELECT DISTINCT customer_unique_id AS person,
         COALESCE(product_category_name_english, p.product_category_name, 'unknown') AS category
  FROM purchases JOIN order_items USING (order_id) JOIN buyers USING (customer_id) JOIN products p USING (product_id)
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
  WHERE order_status = 'delivered' AND order_purchase_timestamp >= '2017-01-01' AND order_purchase_timestamp < '2018-09-01'),
single AS (SELECT category, COUNT(*) AS n FROM bought GROUP BY category),
pairs AS (
  SELECT a.category AS category_a, b.category AS category_b, COUNT(*) AS persons_both
  FROM bought a JOIN bought b ON a.person = b.person AND a.category < b.category GROUP BY ALL)
SELECT category_a, category_b, persons_both, a.n AS persons_a, b.n AS persons_b,
       persons_both * (SELECT COUNT(DISTINCT person) FROM bought)::DOUBLE / (a.n * b.n) AS lift
FROM pairs JOIN single a ON a.category = category_a JOIN single b ON b.category = category_b

WITH c AS (SELECT customer_state AS state, customer_city AS city FROM buyers
           UNION ALL SELECT seller_state, seller_city FROM sellers),
s AS (SELECT state, city, COUNT(*) AS n FROM c WHERE city IS NOT NULL GROUP BY 1, 2),
f AS (SELECT state, city, n, trim(regexp_replace(strip_accents(lower(city)), '\s+', ' ', 'g')) AS normal_city FROM s)
SELECT state, normal_city, COUNT(*) AS spellings, SUM(n) AS rows FROM f GROUP BY 1, 2 HAVING COUNT(*) > 1
